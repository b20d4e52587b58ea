"""SimHash components against pairwise comparison."""

import random

import pytest
import xxhash

from parlor.functions.components import connected_components
from parlor.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def plain_print(text, k=3):
    words = (text or "").encode().lower().split()
    pieces = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, max_bits):
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [min((i for i, g in zip(ids, group) if g == own and i is not None), default=None) for own in group]


def made_texts():
    rng = random.Random(2)
    base = [[f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(rng.randrange(2, 260))] for _ in range(25)]
    texts = []
    for words in base:
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "Édited"
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy).upper() if rng.random() < .2 else " ".join(copy))
    return texts + [None, "", " \n", "a", "A", "a b", "w " * 40000, texts[0], texts[0]]


def test_components_match(spark):
    texts = made_texts()
    ids = [*random.Random(4).sample(range(10**6), len(texts) - 3), None, 5, 5]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in zip(ids, texts)], SCHEMA)
    prints = [plain_print(t) for t in texts]
    expected = sorted(zip(ids, map("{:016x}".format, prints), plain_components(ids, prints, 3)), key=repr)
    found = simhash.components(docs).withColumn("fingerprint", simhash.hex_digits("fingerprint")).collect()
    assert sorted(map(tuple, found), key=repr) == expected
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted({c for _, _, c in expected}, key=repr)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_join_all_close_prints(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 7)):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                at ^= 1 << bit
    prints = sorted(p - (p >> 63 << 64) for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.links(table, max_bits)).collect()}
    assert [found.get(p, p) for p in prints] == plain_components(prints, [p % 2**64 for p in prints], max_bits)


def test_no_rows(spark):
    assert simhash.components(spark.createDataFrame([], SCHEMA)).count() == 0
