"""Near-duplicate documents by SimHash, linked with meet-in-the-middle ball hashing.

A text's fingerprint has 64 bits: a bit is set if it is set in more than half
of the hashes of the text's word shingles. Documents are linked if their
fingerprints differ in at most `max_bits` (3 or fewer) bits, and a component
holds all documents that links join.

Two fingerprints at distance 3 meet at a value that lies one bit from one of
them and two bits from the other, so every fingerprint emits the values around
it and those that share a value are linked. Parity tells who has to go two
bits: fingerprints at distance 3 have different parity, so only those with an
odd number of set bits emit values two bits away. Of any three differing bits
two lie in the same half of the fingerprint, so only pairs of bits within one
half are flipped. Whoever lies within one bit of a value is at most 3 bits from
all who emit it, which verifies a link without comparing pairs: all are linked
to the smallest such fingerprint. A value is emitted by at most 1,057
fingerprints, so no group grows with the data, and equal fingerprints are
joined before.

A null text and one without words have the fingerprint zero, which links like
any other. Null ids are never a component's id unless it has no other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.components import connected_components
from parlor.functions.steps import written
from parlor.llm.columns import text_key

SEED = 42
ROWS_PER_TASK = 2_000_000
ROW_KEY = "__row_key__"
BYTE_PLACES = np.arange(8, dtype=np.int16) * 256
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text, with A to Z in lower case, as a signed 64-bit integer."""
    words = text.lower().split()
    if len(words) > shingle:
        pieces = list(map(b" ".join, zip(*(words[k:] for k in range(shingle)))))
    else:
        pieces = [b" ".join(words)] if words else []
    hashes = b"".join(map(xxhash.xxh64_digest, pieces, repeat(SEED)))
    # How often each value stands at each of the eight bytes gives the count of every bit.
    places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + BYTE_PLACES
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (seen @ BITS_OF_BYTE) > len(pieces)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x.as_py() or b"", shingle) for x in texts.cast(pa.binary())], pa.int64())

    return F.arrow_udf(of_texts, "long")(text)


def _flips(max_bits: int) -> tuple[list[int], list[int]]:
    """Bit masks that fingerprints of even and of odd parity apply, as signed integers."""
    one = [1 << i for i in range(64)]
    near = [0, *one] if max_bits > 1 else [0]
    far = {1: one, 3: [a | b for half in (one[:32], one[32:]) for a, b in combinations(half, 2)]}.get(max_bits, [])
    even, odd = ([m - (m >> 63 << 64) for m in masks] for masks in (near, near + far))
    return even, odd


def _meet(near_bits: int):
    """Links every fingerprint to the smallest that lies within `near_bits` of a value both emitted."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        prints, masks = (table.column(k).to_numpy() for k in range(2))
        values = prints ^ masks
        order = np.argsort(values)
        values, prints, masks = values[order], prints[order], masks[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        near = masks & (masks - 1) == 0 if near_bits else masks == 0
        centre = np.minimum.reduceat(np.where(near, prints, np.iinfo(np.int64).max), first)
        met = np.logical_or.reduceat(near, first)
        sizes = np.diff(np.r_[first, len(values)])
        centre, met = np.repeat(centre, sizes), np.repeat(met, sizes)
        linked = met & (centre != prints)
        pairs = np.unique(np.stack([prints[linked], centre[linked]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return of_partition


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct values of `prints.fingerprint` at most `max_bits` apart.

    Not every such pair is returned, but each is joined by a path of returned ones.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    even, odd = _flips(max_bits)
    # The distinct fingerprints are counted, so that a task holds about ROWS_PER_TASK values at any size.
    needed = math.ceil((prints.count() + 1) * (len(even) + len(odd)) / 2 / ROWS_PER_TASK)
    tasks = max(needed, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    emitted = prints.select("fingerprint").repartition(tasks).select("fingerprint", F.explode(
        F.when(F.bit_count("fingerprint") % 2 == 0, F.lit(even)).otherwise(F.lit(odd))).alias("mask"))
    return (emitted.repartition(tasks, F.col("fingerprint").bitwiseXOR(F.col("mask")))
            .mapInArrow(_meet(max_bits // 2), "a long, b long"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, doc_id: str, text: str) -> DataFrame:
    """(id, key, fingerprint, component, component_id) of every row."""
    prints = written(docs.select(docs[doc_id].alias("id"), text_key(docs[text]).alias("key"),
                                 fingerprint(docs[text], shingle).alias("fingerprint")), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    joined = connected_components(links(distinct, max_bits))
    named = distinct.join(joined, distinct.fingerprint == joined.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.drop("first").join(smallest, "component"), "fingerprint")


def components(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; a component's id is its smallest document id.

    `fingerprint` is a signed integer.
    """
    grouped = _grouped(docs, shingle, max_bits, doc_id, text)
    return grouped.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """`docs` with one row of each component: the one with the smallest id, null ids last."""
    grouped = _grouped(docs, shingle, max_bits, doc_id, text)
    chosen = (grouped.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "key")).alias("least"))
              .select(F.struct("least.id", "least.key").alias("chosen")))
    named = docs.withColumn(ROW_KEY, F.struct(docs[doc_id].alias("id"), text_key(docs[text]).alias("key")))
    # Repeated rows share their key; they meet in one task already, so dropping them moves nothing.
    return named.join(chosen, named[ROW_KEY] == chosen["chosen"], "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
