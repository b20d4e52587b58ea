"""An n-gram model in a trie, and the scores it gives to texts.

The first level of the trie holds the vocabulary, sorted hashes of words with
their counts; a word's number is its rank. Every further level holds the words
that follow the entries of the level above, sorted by number within the range of
their context. Monotone pointers, kept in unary, lead from an entry to the range
of its successors, and a word is searched within that range alone. The levels are
files that Spark tasks write, one set for each range of pairs of words with all
that follows them, and that scoring tasks map into memory.

Probabilities are smoothed after Witten and Bell: the more different words
follow a context, the more weight goes to the probability after the context
without its first word; that of a lone word comes from its count, with `ADDED`
more for every word. Each entry keeps its smoothed probability and the weight
that words not seen after it give to the shorter context. All n-grams of all
training texts count; none is pruned.

Words are split at blanks and compared with A to Z in lower case. A text is
followed by an end token, which is also the context of its first word. A null
text is empty: it has the end token alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.functions.steps import fresh_folder, written
from parlor.llm.elias_fano import EliasFano, Unary, lower_bound
from parlor.llm.files import mapped_array, save_array
from parlor.llm.hashing import Words

END = 0
ADDED = 0.1
TOKENS_AT_ONCE = 1_000_000
TOKENS_COUNTED = 4_000_000  # n-grams of so many tokens are counted before they are sent
PAIRS_PER_FILE = 2_000_000
ORDER = 3
STEPS = 2048  # probabilities and weights are kept as powers of ten in steps of 1/2048

LEVEL = "first long, size long, total long, files array<string>"
PART = "first long, sizes array<long>, files array<array<string>>"


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words and, last, the end token."""
    words = Words((text or b"").lower())
    return np.r_[words.runs(np.arange(len(words)), 1), END]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """First columns, tokens and lengths of whole texts, in groups of about TOKENS_AT_ONCE tokens."""
    keys, parts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            keys.append(key.as_py())
            parts.append(tokens(text.as_py()))
            size += len(parts[-1])
            if size >= TOKENS_AT_ONCE:
                yield keys, np.concatenate(parts), np.array([len(part) for part in parts])
                keys, parts, size = [], [], 0
    if parts:
        yield keys, np.concatenate(parts), np.array([len(part) for part in parts])


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [str(k) for k in range(len(columns))])


def _collected(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    full = [batch for batch in batches if batch.num_rows]
    return [np.concatenate([b.column(k).to_numpy() for b in full]) for k in range(full[0].num_columns)] if full else []


class Level:
    """Sorted values over the files of a level, each with a payload array; opened by the tasks that search it."""

    def __init__(self, described: DataFrame):
        rows = written(described, "level").orderBy("first").collect()  # one short row per file
        self.firsts = np.array([r["first"] for r in rows], np.int64)
        self.starts = np.cumsum([0, *(r["size"] for r in rows)])
        self.totals = np.cumsum([0, *(r["total"] for r in rows)])
        self.files = [list(r["files"]) for r in rows]

    def search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rank of the successor, whether it equals the value, and its payload (0 if not), for sorted values."""
        rank, found, load = np.zeros(len(values), np.int64), np.zeros(len(values), bool), np.zeros(len(values), np.int64)
        bounds = np.r_[0, np.searchsorted(values, self.firsts[1:]), len(values)] if self.files else [0]
        for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low < high:
                size = int(self.starts[k + 1] - self.starts[k])
                part = EliasFano.mapped(int(self.firsts[k]), size, self.files[k][:3])
                at, held = part.successor(values[low:high])
                rank[low:high], found[low:high] = self.starts[k] + at, held
                load[low:high] = np.where(held, mapped_array(self.files[k][3])[np.minimum(at, size - 1)], 0)
        return rank, found, load


def _vocabulary(folder: str) -> Callable:
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _collected(batches):
            words, counts = columns
            files = [*EliasFano.of(words).save(folder), save_array(folder, counts)]
            yield pa.RecordBatch.from_pydict({"first": [int(words[0])], "size": [len(words)],
                                              "total": [int(counts.sum())], "files": [files]})

    return of_partition


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mapped_array.cache_clear()  # a worker that scored by an earlier model still holds its pages in memory
    for _, found, _ in _grouped(batches):
        yield _rows(*np.unique(found, return_counts=True))


def _bounds(spark: SparkSession, level: Level, parts: int) -> np.ndarray:
    """Values of `context * words + word` that cut the pairs into about equal parts.

    A context has as many pairs as the word has counts, spread evenly over its
    range, so a frequent context spans several parts. Tasks read the counts and
    return the cuts alone.
    """
    total, size = int(level.totals[-1]), int(level.starts[-1])

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.arange(1, parts) * (total / parts)
        for batch in batches:
            for k in batch.column(0).to_pylist():
                inside = asked[(asked >= level.totals[k]) & (asked < level.totals[k + 1])]
                if len(inside):
                    sums = np.r_[0, np.cumsum(mapped_array(level.files[k][3]))] + level.totals[k]
                    at = np.searchsorted(sums, inside, "right") - 1
                    share = (inside - sums[at]) / (sums[at + 1] - sums[at])
                    yield _rows((level.starts[k] + at) * size + (share * size).astype(np.int64))

    if parts == 1:
        return np.empty(0, np.int64)
    files = spark.range(0, len(level.files), 1, len(level.files))
    return np.array(sorted(r["cut"] for r in files.mapInArrow(of_partition, "cut long").collect()), np.int64)


class Numbering:
    """Numbers and counts of words by the first level; -1 and 0 for unknown ones."""

    def __init__(self, words: Level):
        self.words = words

    def of(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, back = np.unique(found, return_inverse=True)
        rank, held, counts = self.words.search(distinct)
        return np.where(held, rank, -1)[back], counts[back]


def _contexts(values: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    before = np.r_[end, values[:-1]]
    before[np.cumsum(lengths)[:-1]] = end
    return before


def _windows(numbers: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """The context of every token, the token and those after it, `order` in all; -1 past the end of the text."""
    columns, ends = [_contexts(numbers, lengths, numbers[-1]), numbers], np.cumsum(lengths) - 1
    while len(columns) < order:
        following = np.r_[columns[-1][1:], -1]
        following[ends] = -1
        columns.append(following)
    return columns


def _counted(columns: list[np.ndarray], counts: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct windows in order with the sums of their counts."""
    keys, reach = columns[0].astype(np.int64), size
    for column in columns[1:]:
        if reach * (size + 1) >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            reach = len(distinct)
        keys, reach = keys * (size + 1) + (column + 1), reach * (size + 1)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return [column[order[first]] for column in columns], np.add.reduceat(counts[order], first)


def _count_windows(numbering: Numbering, size: int, bounds: np.ndarray, order: int) -> Callable:
    """Counted windows as packed arrays, one row for each part of the pairs that begin them."""
    kind = _number_type(size)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for _, found, lengths in _grouped(batches):
            numbers, _ = numbering.of(found)
            held.append(_windows(numbers.astype(kind), lengths, order))
            if sum(len(columns[0]) for columns in held) >= TOKENS_COUNTED:
                yield send(held)
                held = []
        if held:
            yield send(held)

    def send(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*held)]
        columns, counts = _counted(columns, np.ones(len(columns[0]), np.int64), size)
        cuts = np.r_[0, np.searchsorted(columns[0].astype(np.int64) * size + columns[1], bounds), len(counts)]
        parts = np.flatnonzero(np.diff(cuts))
        ranges = [slice(cuts[part], cuts[part + 1]) for part in parts]
        return pa.RecordBatch.from_arrays([
            pa.array(parts.astype(np.int32)),
            pa.array([np.concatenate([column[r] for column in columns]).tobytes() for r in ranges], pa.binary()),
            pa.array([counts[r].astype(np.int32).tobytes() for r in ranges], pa.binary())], ["part", "windows", "counts"])

    return of_partition


def _number_type(size: int) -> np.dtype:
    return np.dtype(np.int32 if size < 2**31 else np.int64)


def _part_files(folder: str, size: int, order: int) -> Callable:
    """Writes the levels below the vocabulary for each part of the pairs in a partition."""
    kind = _number_type(size)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        merged: dict[int, int] = {}
        for batch in batches:
            for part, windows, counts in zip(*batch.columns):
                own = held.setdefault(part.as_py(), [])
                columns = np.frombuffer(windows.as_buffer(), kind).reshape(order, -1)
                own.append(([*columns], np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)))
                # Merging as rows arrive keeps the memory to that of the distinct windows.
                if sum(len(n) for _, n in own) > 2 * merged.get(part.as_py(), 0) + PAIRS_PER_FILE:
                    own[:] = [merge(own)]
                    merged[part.as_py()] = len(own[0][1])
        for part in sorted(held):
            yield save(*merge(held.pop(part)))

    def merge(own: list) -> tuple[list[np.ndarray], np.ndarray]:
        return _counted([np.concatenate(column) for column in zip(*(columns for columns, _ in own))],
                        np.concatenate([counts for _, counts in own]), size)

    def save(columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        sizes, files = [], []
        above = columns[0] - columns[0][0]  # number of the entry above each window, within the part
        changed = np.r_[True, columns[0][1:] != columns[0][:-1]]
        for column in columns[1:]:
            changed[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(changed)
            seen, real = np.add.reduceat(counts, starts), column[starts] >= 0
            starts, seen = starts[real], seen[real]
            sizes.append(len(starts))
            files.append([save_array(folder, column[starts]), *Unary.of(above[starts].astype(np.int64)).save(folder),
                          save_array(folder, seen.astype(np.min_scalar_type(seen.max())))] if len(starts) else [])
            begun = np.zeros(len(counts), np.int64)
            begun[starts] = 1
            above = np.cumsum(begun) - 1
        return pa.RecordBatch.from_arrays([
            pa.array([int(columns[0][0]) * size + int(columns[1][0])]), pa.array([sizes], pa.list_(pa.int64())),
            pa.array([files], pa.list_(pa.list_(pa.string())))], ["first", "sizes", "files"])

    return of_partition


def _counts_of(words: Level, numbers: np.ndarray) -> np.ndarray:
    """Counts of words by their sorted numbers."""
    out, bounds = np.zeros(len(numbers), np.int64), np.searchsorted(numbers, words.starts)
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low < high:
            out[low:high] = mapped_array(words.files[k][3])[numbers[low:high] - words.starts[k]]
    return out


def _codes(shares: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(shares) * STEPS).astype(np.uint16)


def _logs(codes: np.ndarray) -> np.ndarray:
    return codes / -STEPS


class NgramModel:
    """All levels of the trie; small enough to send to tasks, which map its files.

    Level 0 holds the pairs, level 1 the triples and so on. An entry's number
    counts through the parts of its level.
    """

    def __init__(self, words: Level, parts: list, order: int):
        self.words, self.order = words, order
        self.n_tokens, self.n_words = int(words.totals[-1]), int(words.starts[-1])
        parts = sorted(parts, key=lambda r: r["first"])
        self.firsts = np.array([r["first"] for r in parts], np.int64)
        self.starts = [np.cumsum([0, *(r["sizes"][level] for r in parts)]) for level in range(order - 1)]
        self.files = [[list(r["files"][level]) for r in parts] for level in range(order - 1)]
        self.shares: list[list[str | None]] = []  # files of smoothed probabilities, by level and part
        self.weights: list[list[str | None]] = []  # files of the weights of shorter contexts

    def _pointers(self, level: int, part: int) -> Unary:
        return Unary.mapped(int(self.starts[level][part + 1] - self.starts[level][part]), self.files[level][part][1:3])

    def _plain(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1))

    def _kinds(self, contexts: np.ndarray) -> np.ndarray:
        """How many different words follow each of the sorted, distinct words."""
        edges = np.unique(np.r_[contexts, contexts + 1])
        at, bounds = np.zeros(len(edges), np.int64), np.r_[np.searchsorted(edges * self.n_words, self.firsts, "right"), len(edges)]
        for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low < high:
                inside = edges[low:high] - self.firsts[part] // self.n_words
                at[low:high] = self.starts[0][part] + self._pointers(0, part).begin(inside)
        return at[np.searchsorted(edges, contexts + 1)] - at[np.searchsorted(edges, contexts)]

    def _within(self, level: int, part: int, above: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Entries of a part for words in the ranges of the entries above them, -1 for words not there."""
        if not self.files[level][part]:
            return np.full(len(numbers), -1)
        held, pointers = mapped_array(self.files[level][part][0]), self._pointers(level, part)
        last = pointers.begin(above + 1)
        at = lower_bound(held, numbers, pointers.begin(above), last)
        return np.where((at < last) & (held[np.minimum(at, len(held) - 1)] == numbers), at, -1)

    def pairs(self, contexts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of pairs of words and the logarithms of their smoothed probabilities; -1 and 0 for unseen pairs."""
        asked, back = np.unique(np.where((contexts >= 0) & (numbers >= 0), contexts * self.n_words + numbers, -1),
                                return_inverse=True)
        entries, logs = np.full(len(asked), -1), np.zeros(len(asked))
        bounds = np.r_[np.searchsorted(asked, self.firsts), len(asked)]
        for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low < high:
                above, inside = np.divmod(asked[low:high], self.n_words)
                at = self._within(0, part, above - self.firsts[part] // self.n_words, inside)
                entries[low:high] = np.where(at >= 0, self.starts[0][part] + at, -1)
                logs[low:high] = np.where(at >= 0, _logs(mapped_array(self.shares[0][part])[at]), 0)
        return entries[back], logs[back]

    def longer(self, level: int, above: np.ndarray, numbers: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of words after entries of the level above, and the logarithms of their smoothed probabilities.

        `shorter` has the logarithms after the context without its first word;
        they hold where the context is unseen (-1).
        """
        entries, logs, order = np.full(len(above), -1), shorter.copy(), np.argsort(above)
        bounds = np.searchsorted(above[order], self.starts[level - 1])
        for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low < high and self.files[level][part]:
                own = order[low:high]
                inside = above[own] - self.starts[level - 1][part]
                at = self._within(level, part, inside, numbers[own])
                entries[own] = np.where(at >= 0, self.starts[level][part] + at, -1)
                logs[own] = np.where(at >= 0, _logs(mapped_array(self.shares[level][part])[at]),
                                     shorter[own] + _logs(mapped_array(self.weights[level][part])[inside]))
        return entries, logs

    def _smooth(self, level: int, folder: str) -> Callable:
        """Writes the smoothed probabilities of a level, and the weights of its contexts, for parts given by number."""
        def of_part(part: int) -> tuple[str | None, str | None]:
            if not self.files[level][part]:
                return None, None
            above, counts = self._pointers(level, part).numbers(), mapped_array(self.files[level][part][3])
            if level:
                totals = mapped_array(self.files[level - 1][part][3])
                kinds = np.bincount(above, minlength=len(totals))
            else:
                contexts = np.arange(above[-1] + 1) + self.firsts[part] // self.n_words
                totals, kinds = _counts_of(self.words, contexts), self._kinds(contexts)
            shares = np.empty(len(above), np.uint16)
            for low in range(0, len(above), TOKENS_AT_ONCE):
                own = slice(low, low + TOKENS_AT_ONCE)
                kind, total = kinds[above[own]], totals[above[own]].astype(np.int64)
                shares[own] = _codes((counts[own] + kind * shorter(part, above[own], own)) / (total + kind))
            weights = _codes(np.where(kinds > 0, kinds / (totals + np.maximum(kinds, 1)), 1)) if level else None
            return save_array(folder, shares), None if weights is None else save_array(folder, weights)

        def shorter(part: int, above: np.ndarray, own: slice) -> np.ndarray:
            """Smoothed probabilities of the last words after their contexts without the first word."""
            words = [mapped_array(self.files[level][part][0])[own].astype(np.int64)]
            if not level:
                distinct, back = np.unique(words[0], return_inverse=True)
                return self._plain(_counts_of(self.words, distinct))[back]
            for upper in range(level - 1, -1, -1):
                words.insert(0, mapped_array(self.files[upper][part][0])[above].astype(np.int64))
                if upper:
                    above = self._pointers(upper, part).numbers()[above]
            entries, logs = self.pairs(words[0], words[1])
            for deeper, numbers in enumerate(words[2:], 1):
                entries, logs = self.longer(deeper, entries, numbers, logs)
            return 10.0 ** logs

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch.column(0).to_pylist():
                    yield pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([f], pa.string()) for f in of_part(part))],
                                                     ["part", "shares", "weights"])

        return of_partition

    def smooth(self, spark: SparkSession, folder: str) -> NgramModel:
        """Adds the smoothed probabilities, level by level, as each needs those of the level above."""
        for level in range(self.order - 1):
            parts = spark.range(0, len(self.firsts), 1, len(self.firsts))
            rows = sorted(parts.mapInArrow(self._smooth(level, folder), "part long, shares string, weights string").collect())
            self.shares.append([r["shares"] for r in rows])
            self.weights.append([r["weights"] for r in rows])
        return self

    def log_probabilities(self, found: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, log10 of the plain and log10 of the smoothed probability of every token."""
        numbers, counts = Numbering(self.words).of(found)
        plain = np.log10(self._plain(counts))
        if not len(self.firsts):
            return counts, plain, plain
        contexts, before = _contexts(numbers, lengths, numbers[-1]), _contexts(counts, lengths, counts[-1])
        known, back = np.unique(contexts, return_inverse=True)
        kinds = np.where(contexts >= 0, self._kinds(known)[back], 1)
        entries, logs = self.pairs(contexts, numbers)
        logs = np.where(entries >= 0, logs, plain + np.log10(kinds / (before + kinds)))
        first = np.cumsum(lengths)[:-1]
        for level in range(1, self.order - 1):
            above = np.r_[-1, entries[:-1]]
            above[first] = -1
            entries, logs = self.longer(level, above, numbers, logs)
        return counts, plain, logs

    def score(self, docs: DataFrame) -> DataFrame:
        """(key, n_tokens, n_known, base_score, score) of every text; `docs` has a struct `key` and a `text`."""
        kind = docs.schema["key"].dataType

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for own, found, lengths in _grouped(batches):
                counts, plain, smooth = self.log_probabilities(found, lengths)
                first = np.r_[0, np.cumsum(lengths)[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "key": own, "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                    "base_score": np.add.reduceat(plain, first), "score": np.add.reduceat(smooth, first)})

        return docs.select("key", "text").mapInArrow(
            of_partition, f"key {kind.simpleString()}, n_tokens long, n_known long, base_score double, score double")


def train(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Counts all n-grams of up to `order` words, two at least, in the one column of `texts` and writes the trie to the shared folder."""
    spark = texts.sparkSession
    folder = fresh_folder(spark, "trie")
    rows = texts.select(F.lit(0), texts.columns[0])
    counted = rows.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = Level(written(counted, "words").repartitionByRange("word").sortWithinPartitions("word")
                  .mapInArrow(_vocabulary(folder), LEVEL))
    if not words.files:
        return NgramModel(words, [], order)
    size, parts = int(words.starts[-1]), max(1, math.ceil(int(words.totals[-1]) / PAIRS_PER_FILE))
    windows = rows.mapInArrow(_count_windows(Numbering(words), size, _bounds(spark, words, parts), order),
                              "part int, windows binary, counts binary")
    files = windows.repartitionById(parts, "part").mapInArrow(_part_files(folder, size, order), PART)
    return NgramModel(words, files.collect(), order).smooth(spark, folder)


def score_held_out(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Trains on nine tenths of `docs`, chosen by a checksum of the id, and scores all of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    plain word frequencies) and score (by the model of `order`), both as log10
    probabilities of the text. A null id counts as an empty one.
    """
    checksum = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary"))
    named = docs.select(F.struct(docs["doc_id"], (checksum % 10 == 0).alias("held_out")).alias("key"), docs["text"])
    model = train(named.where(~F.col("key.held_out")).select("text"), order)
    return model.score(named).select("key.doc_id", "key.held_out", "n_tokens", "n_known",
                                     F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
