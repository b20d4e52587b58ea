"""Spelling variants: frequent words one edit apart, each led back to its commonest form.

One inserted, deleted or replaced letter changes a word's letter counts by one
or two in all. Words therefore lie as points in a space with one axis per
letter, and a word's neighbours are found by range searches in k-d trees over
these points, which skip every box that is too far away. The order of letters is
checked last. Words of equal length, and words that differ in length by one, are
searched apart.

A k-d tree fitted on a bounded sample of the vocabulary cuts the space into
regions; a word is stored in one region and searched for in all that its reach
touches. Every region of each length is one group of a Spark job.

A null text holds no words. Texts are read whole, whatever their length;
repeated rows count again, and other columns have no effect.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.functions.steps import written

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SHORTEST = 6
LEAST_COUNT = 5
COMMONER = 5
REGION_WORDS = 5000
SAMPLE_WORDS = 100_000
SAMPLE_PER_REGION = 10
TALLY_WORDS = 200_000
LEAF_POINTS = 256
QUERIES_AT_ONCE = 4096
LETTERS_AT_ONCE = 1 << 22

_AXIS = np.zeros(256, np.int64)
_AXIS[np.frombuffer(LETTERS.encode("latin-1"), np.uint8)] = np.arange(len(LETTERS))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the words in texts, summed over as many texts as memory allows."""
    run = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")
    found: Counter[str] = Counter()

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                           ["word", "n"])
        found.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            # Lower-casing bytes changes only A to Z.
            found.update(run.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
            if len(found) > TALLY_WORDS:
                yield flushed()
    yield flushed()


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): words of six letters and more that occur five times and more.

    Words are runs of Latin letters, with only A to Z lower-cased.
    """
    counted = docs.select(F.col("text").cast("binary")).mapInArrow(_tally, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word with how often it has each letter; counts over 255 stay at 255, which only shortens distances."""
    letters = _AXIS[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.zeros((len(words), len(LETTERS)), np.int32)
    np.add.at(counts, (rows, letters), 1)
    return np.minimum(counts, 255, out=counts).astype(np.int16)


@dataclass
class Box:
    """A node of a k-d tree: the range it covers on every axis, and its halves or else its points."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    halves: list[Box] = field(default_factory=list)
    number: int = 0


def grow(points: np.ndarray, leaf: int, whole_space: bool) -> Box:
    """A k-d tree whose leaves hold at most `leaf` points, or equal ones.

    Its leaves cover the whole space without overlap, or else just their points.
    """
    root = Box(np.zeros(points.shape[1], np.int16), np.full(points.shape[1], 255, np.int16), np.arange(len(points)))
    open_boxes, leaves = [root], 0
    while open_boxes:
        box = open_boxes.pop()
        inside = points[box.points]
        if not whole_space and len(inside):
            box.low, box.high = inside.min(0), inside.max(0)
        axis = int(inside.var(0).argmax()) if len(inside) > leaf else -1
        if axis < 0 or inside[:, axis].min() == inside[:, axis].max():
            box.number, leaves = leaves, leaves + 1
            continue
        values = inside[:, axis]
        cut = min(int(np.median(values)), int(values.max()) - 1)
        low_high, high_low = box.high.copy(), box.low.copy()
        low_high[axis], high_low[axis] = cut, cut + 1
        box.halves = [Box(box.low, low_high, box.points[values <= cut]), Box(high_low, box.high, box.points[values > cut])]
        box.points = box.points[:0]
        open_boxes += box.halves
    return root


def reached(tree: Box, queries: np.ndarray, reach: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Each leaf with the queries that have some point of its box within `reach` steps."""
    waiting = [(tree, np.arange(len(queries)))]
    while waiting:
        box, at = waiting.pop()
        asked = queries[at]
        away = (np.maximum(box.low - asked, 0) + np.maximum(asked - box.high, 0)).sum(1)
        at = at[away <= reach]
        if len(at) and box.halves:
            waiting += [(half, at) for half in box.halves]
        elif len(at):
            yield box, at


def fit_regions(words: DataFrame) -> Box:
    """A k-d tree over a sample of about `SAMPLE_WORDS` words at most, with about `REGION_WORDS` of all words a region."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)))
    points = letter_counts([row.word for row in sample.select("word").collect()])
    return grow(points, max(SAMPLE_PER_REGION, int(REGION_WORDS * share)), whole_space=True)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each pair of rows of letters: do they differ by one replaced letter, or one that `long` has more?"""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= short.shape[1]


def _unary(counts: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Counts as rows of ones, so that the product of two rows is the number of letters they share."""
    return np.concatenate([counts[:, [axis]] > np.arange(top) for axis, top in enumerate(most) if top], 1).astype(np.float32)


def _search(length: int, words: list[str], role: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (from, to) of words one edit apart; `to` lies in this region and has `length` letters.

    Roles: 0 for the region's own words, 1 for words of other regions, 2 for words one letter shorter.
    """
    counts = letter_counts(words)
    own = np.flatnonzero(role == 0)
    if not len(own):
        return
    tree, unary = grow(counts[own], LEAF_POINTS, whole_space=False), _unary(counts, counts.max(0))
    step = max(1, LETTERS_AT_ONCE // length)
    for asking, reach in ((np.flatnonzero(role < 2), 2), (np.flatnonzero(role == 2), 1)):
        if not len(asking):
            continue
        spelled = [np.frombuffer("".join(words[i] for i in rows).encode("latin-1"), np.uint8).reshape(len(rows), -1)
                   for rows in (asking, own)]
        capped = counts[asking].max() == 255
        for leaf, at in reached(tree, counts[asking], reach):
            for low in range(0, len(at), QUERIES_AT_ONCE):
                some = at[low:low + QUERIES_AT_ONCE]
                shared = unary[asking[some]] @ unary[own[leaf.points]].T
                a, b = np.nonzero(shared == length - 1 if not capped else shared < length)
                for k in range(0, len(a), step):
                    x, y = some[a[k:k + step]], leaf.points[b[k:k + step]]
                    near = _one_edit(spelled[0][x], spelled[1][y])
                    yield asking[x[near]], own[y[near]]


def _neighbours(group: pa.Table) -> pa.Table:
    """(word, n_near, best) as far as one region knows: how many near words, and the commonest of them."""
    length, words = group.column("length")[0].as_py(), group.column("word").to_pylist()
    n, role = group.column("n").to_numpy(), group.column("role").to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for a, b in _search(length, words, role):
        shorter = role[a] == 2
        a, b = np.r_[a, b[shorter]], np.r_[b, a[shorter]]
        np.add.at(near, a, 1)
        np.minimum.at(best, a, rank[b])
    known = np.flatnonzero(near)
    chosen = [order[k] for k in best[known]]
    best_words = pa.StructArray.from_arrays(
        [pa.array(-n[chosen], pa.int64()), pa.array([words[i] for i in chosen], pa.string())], ["fewer", "word"])
    return pa.table({"word": pa.array([words[i] for i in known], pa.string()), "n_near": near[known], "best": best_words})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): the number of words one edit apart and the commonest of them.

    `words` has distinct words and their counts `n`. Of equally common words the first in
    code-point order counts. Words without a near word are not returned.
    """
    tree = fit_regions(words)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, lengths = batch.column(0).to_pylist(), np.array([len(w) for w in batch.column(0).to_pylist()], int)
            counts = letter_counts(names)
            home = np.empty(len(names), int)
            for leaf, at in reached(tree, counts, 0):
                home[at] = leaf.number
            for longer, reach in ((0, 2), (1, 1)):
                for leaf, at in reached(tree, counts, reach):
                    role = np.full(len(at), 2) if longer else (home[at] != leaf.number).astype(int)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lengths[at] + longer, pa.int32()), pa.array(np.full(len(at), leaf.number), pa.int32()),
                         pa.array(role, pa.int32()), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))],
                        ["length", "region", "role", "word", "n"])

    placed = words.select("word", "n").mapInArrow(dealt, "length int, region int, role int, word string, n long")
    found = placed.groupBy("length", "region").applyInArrow(
        _neighbours, "word string, n_near long, best struct<fewer: long, word: string>")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.fewer")).alias("form_n")))


def _with_roots(forms: DataFrame) -> DataFrame:
    """`forms` with the last word that each one's forms lead to.

    Each round doubles the steps a word has followed. Counts grow fivefold with
    every form, so a handful of rounds settles the longest chain.
    """
    ahead = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = written(ahead.join(onward, "root", "left")
                        .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                        "roots")
        if not ahead.where("moved").take(1):
            return forms.join(ahead.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        ahead = ahead.drop("moved")


def group_variants(docs: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every frequent word of the texts in `docs`.

    `form` is the commonest word one edit apart if it occurs five times as often
    or more, else null; `root` is the word that following forms ends at. No rows
    come from an empty table.
    """
    words = written(vocabulary(docs), "vocabulary")
    common = F.col("form_n") >= COMMONER * F.col("n")
    forms = written(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"),
        F.when(common, F.col("form_n")).alias("form_n")), "forms")
    return _with_roots(forms)
