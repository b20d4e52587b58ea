"""The corpus operators applied to the tables of a location, each as `(spark, location) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.llm import (
    bpe, classifier, language_model, lines, merkle, mixing, passages, pii, quality, simhash, warc, whitening,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def rank_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded, and its ids decoded again."""
    codec = bpe.Codec(bpe.read_ranks(ranks))
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, location: str) -> DataFrame:
    return token_digests(_documents(spark, location), rank_file())


def documents_without_boilerplate(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, removed_lines, text): every document without the lines that five or more sources share."""
    return lines.remove_shared_lines(_documents(spark, location)).select("doc_id", "removed_lines", "text")


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) by three-word shingles and at most three differing bits."""
    found = simhash.components(_documents(spark, location))
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    return quality.judge(_documents(spark, location))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shards): how many words of each document the mix takes."""
    planned = mixing.plan(_documents(spark, location))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.size("shards")).alias("taken"), "shards")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every page, as read back from archives."""
    index = warc.write_archives(spark.read.parquet(f"{location}/pages.parquet"))
    return warc.read_records(index).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    return merkle.compare_with_next(_documents(spark, location))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) after cutting passages of 50 words and more that recur."""
    left = passages.remove_repeated_passages(_documents(spark, location))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, n_secret, base_sha256, spans) with spans written as `kind:start:end`."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = pii.report(_documents(spark, location))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "n_secret",
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    return language_model.score_held_out(_documents(spark, location))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Up to 32 whitened components of every embedding; a deviation that no long holds is null."""
    found = whitening.whiten(spark.read.parquet(f"{location}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, learned from the labels of the others."""
    return classifier.score_quality(_documents(spark, location), spark.read.parquet(f"{location}/labels.parquet"))
