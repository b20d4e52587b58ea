"""Encoding against the tiktoken library, and exact round trips."""

import os
import random

import tiktoken

from parlor.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_texts():
    rng = random.Random(6)
    marks = ["'s", "'LL", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "\0", "🙂", "é", "é",
             "日本語", "12", "٣", "½", "word", "Größe", "...", "<unk>", "▁", "�", ""]
    mixed = ["".join(rng.choices(marks, k=rng.randrange(60))) for _ in range(300)]
    return mixed + ["a" * 50000, " " * 3000 + "x", "ab " * 30000, "", None, None, *mixed[:3]]


def test_equals_tiktoken_and_round_trips(spark):
    tokens = bpe.read_ranks(RANKS)
    codec = bpe.Codec(tokens)
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.withColumn("ids", codec.encode(docs.text))
    for row in encoded.withColumn("back", codec.decode(encoded.ids)).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_null_ids_and_no_rows(spark):
    codec = bpe.Codec(bpe.read_ranks(RANKS))
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [bytes(r[0]) for r in ids.select(codec.decode(ids.ids)).collect()] == [b"", b""]
    none = spark.createDataFrame([], "text string")
    assert none.select(codec.encode(none.text)).count() == 0
