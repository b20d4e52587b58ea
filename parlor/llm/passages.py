"""Removal of passages that documents share, found by difference-cover anchors.

Every run of `WINDOW` words that also starts in a document with a smaller id is
cut. Hashing each run of every text would shuffle one row per word. Instead only
the `ANCHOR`-word runs that begin at cover positions are hashed: word numbers
whose remainder by `PERIOD` lies in `COVER`. Each remainder is a difference of
two cover members, so two equal runs of `WINDOW` words, wherever they begin,
have an equal anchor at the same distance from their start. Anchors that two
different texts share extend to the runs around them; those runs are hashed
whole and compared by the smallest id that holds them.

Words are compared exactly as they stand, by 64-bit hashes, whatever blanks lie
between them. Texts that equal another text are found by a hash of the whole
text. Rows with equal id and text are one document. A null text has no words; a
document without an id loses nothing and takes nothing from others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.steps import fresh_folder, written
from parlor.llm.columns import text_key
from parlor.llm.files import mapped_array, save_array
from parlor.llm.hashing import Words

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1

def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of a text's anchors; a text without a whole window has none."""
    at = np.arange(len(words) - ANCHOR + 1 if len(words) >= WINDOW else 0)
    at = at[np.isin(at % PERIOD, COVER)]
    return at, words.runs(at, ANCHOR)


def _lists(parts: list[np.ndarray], values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)


def anchors(text: Column) -> Column:
    """The distinct anchor hashes of a text."""
    def of_texts(texts: pa.Array) -> pa.Array:
        parts = [np.unique(_anchors(Words(x.as_py()))[1]) for x in texts.cast(pa.binary())]
        return _lists(parts, pa.array(np.concatenate([np.empty(0, np.int64), *parts])))

    return F.arrow_udf(of_texts, "array<long>")(text)


def _save_sorted(folder: str):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy() for batch in batches if batch.num_rows]
        if parts:
            values = np.concatenate(parts)
            yield pa.RecordBatch.from_pydict({"first": [int(values[0])], "file": [save_array(folder, values)]})

    return of_partition


class HashSet:
    """A set of hashes in sorted, memory-mapped files, each with the hashes of one range."""

    def __init__(self, hashes: DataFrame):
        files = written(hashes.repartitionByRange(hashes.columns[0]).sortWithinPartitions(hashes.columns[0])
                        .mapInArrow(_save_sorted(fresh_folder(hashes.sparkSession, "hashes")), "first long, file string"))
        found = files.orderBy("first").collect()  # one short row per file
        self.firsts, self.files = np.array([f.first for f in found], np.int64), [f.file for f in found]

    def holds(self, values: np.ndarray) -> np.ndarray:
        order = np.argsort(values)
        ranked, held = values[order], np.zeros(len(values), bool)
        bounds = np.r_[np.searchsorted(ranked, self.firsts), len(values)]
        for file, low, high in zip(self.files, bounds, bounds[1:]):
            if low < high:
                known = mapped_array(file)
                at = np.minimum(np.searchsorted(known, ranked[low:high]), len(known) - 1)
                held[order[low:high]] = known[at] == ranked[low:high]
        return held


def windows_around(text: Column, shared: HashSet) -> Column:
    """(at, run) of every `WINDOW`-word run that holds a shared anchor."""
    def of_text(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        words = Words(text)
        at, hashes = _anchors(words)
        reach = np.zeros(len(words) + 1, np.int64)
        hit = at[shared.holds(hashes)]
        np.add.at(reach, np.maximum(hit - (PERIOD - 1), 0), 1)
        np.add.at(reach, hit + 1, -1)
        starts = np.flatnonzero(np.cumsum(reach)[:max(len(words) - WINDOW + 1, 0)])
        return starts, words.runs(starts, WINDOW)

    def of_texts(texts: pa.Array) -> pa.Array:
        parts = [of_text(x.as_py()) for x in texts.cast(pa.binary())]
        at, run = (np.concatenate([np.empty(0, np.int64), *(part[k] for part in parts)]) for k in range(2))
        values = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(run)], ["at", "run"])
        return _lists([part[0] for part in parts], values)

    return F.arrow_udf(of_texts, "array<struct<at int, run long>>")(text)


def without_runs(text: Column, starts: Column, whole: Column) -> Column:
    """(n_words, n_removed, kept): the text's words without the runs of `WINDOW` words from `starts`."""
    def of_texts(texts: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
        out = []
        for text, at, copied in zip(texts.cast(pa.binary()), starts, whole):
            words = (text.as_py() or b"").split()
            change = np.zeros(len(words) + 1, np.int64)
            if copied.as_py() and len(words) >= WINDOW:
                change[0] = 1
            elif at.is_valid:
                begins = at.values.to_numpy()
                np.add.at(change, begins, 1)
                np.add.at(change, begins + WINDOW, -1)
            cut = np.cumsum(change)[:-1] > 0
            kept = [words[i] for i in np.flatnonzero(~cut)] if cut.any() else words
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*out) if out else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_words", "n_removed", "kept"])

    return F.arrow_udf(of_texts, "n_words long, n_removed long, kept string")(text, starts, whole)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; `kept` joins the words left by single spaces."""
    own = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), text_key(docs[text]).alias("key"))
    held = own.select("key", F.explode(anchors(F.col("text"))).alias("anchor"))
    shared = HashSet(held.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b"))
                     .where("a != b").select("anchor"))
    runs = written(own.where("id is not null").select(
        "id", "key", F.explode(windows_around(F.col("text"), shared)).alias("w")).select("id", "key", "w.*"), "runs")
    first = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    cuts = (runs.join(first, "run").where("id > first")
            .groupBy("id", "key").agg(F.collect_set("at").alias("starts")))
    keys = own.select("id", "key").where("id is not null")
    original = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = keys.join(original, "key").where("id > first").select("id", "key").distinct()
    # Each document has one row here, so the texts meet it without a crowded key.
    cuts = (cuts.withColumn("copy", F.lit(False))
            .unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
            .groupBy(F.struct("id", "key").alias("document"))
            .agg(F.first("starts", ignorenulls=True).alias("starts"), F.max("copy").alias("copy")))
    left = own.join(cuts, F.struct("id", own["key"]) == cuts["document"], "left")
    return left.select(F.col("id").alias("doc_id"), without_runs(
        own["text"], F.col("starts"), F.coalesce("copy", F.lit(False))).alias("left")).select("doc_id", "left.*")
