"""From raw documents to token digests: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept. `run` applies all
stages to the `documents` table of a location, writing each result to the
shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlor.functions.steps import written
from parlor.llm import lines, mixing, quality, queries, simhash


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return lines.keep_unshared(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return queries.token_digests(docs, queries.rank_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
