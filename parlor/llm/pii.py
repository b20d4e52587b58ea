"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers with a right check
digit and international phone numbers. A linear-chain conditional random field
over word shapes then adds what only looks like one of these: cards with a wrong
digit, phone numbers without a country code; and secrets such as access tokens,
which no pattern covers. It is trained from a small labelled
table and decodes with the Viterbi algorithm in numpy batches. Its spans never
replace or overlap those of the patterns.

Only words with a digit or an at sign can carry a label, so a chain falls apart
at all other words and each run of such words is decoded alone, with the same
result as the whole text. A null text counts as an empty one. Positions are
code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.llm.pii_examples import SENTENCES

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
Span = tuple[int, int, int]  # start, number of the kind, end

_SIGNAL = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an at sign; it is only tried at the start of a word.
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_CORE = re.compile(r"[+(]*[^\W_].*[^\W_]|[+(]*[^\W_]", re.S)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans by pattern, each kind from the left without overlap, in the order of their starts."""
    found: list[Span] = []
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((start, 0, end))
    for match in _DOTTED.finditer(text):
        at, parts = match.start(), match.group().split(".")
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            length = sum(map(len, four)) + 3
            numbers = [part.lstrip("0") or "0" for part in four]
            if all(len(number) < 4 and int(number) <= 255 for number in numbers):
                found.append((at, 1, at + length))
            at += length + 1
    for match in _DIGITS.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def word_runs(text: str) -> list[list[tuple[int, int]]]:
    """Spans of the words that can carry a label, in runs of neighbours."""
    runs: list[list[tuple[int, int]]] = []
    for match in _WORD.finditer(text):
        if runs and not text[runs[-1][-1][1]:match.start()].strip(" \t\n\v\f\r"):
            runs[-1].append(match.span())
        else:
            runs.append([match.span()])
    return runs


def _shape(word: str) -> tuple[str, ...]:
    """Features of a word's form: with and without the lengths of its numbers, its size and how mixed it is."""
    core = _CORE.search(word)
    core = core.group() if core else word
    letters = re.sub(r"[^\W\d_]+", "x", core)
    digits, switches = sum(c.isdigit() for c in core), len(re.findall(r"x\d", letters))
    return (re.sub(r"\d+", lambda m: f"<{len(m.group())}>", letters), re.sub(r"\d+", "<>", letters),
            f"digits {min(digits, 20)}", "@" if "@" in core else "no @", "x" if "x" in letters else "no x",
            f"size {min(len(core) // 8, 8)}", f"mixed {min(switches // 2, 4)}",
            "marks" if re.search(r"[^\w]|_", core) else "no marks")


def _features(words: list[str]) -> list[list[str]]:
    shapes = [_shape(word) for word in words]
    around = [("edge",), *shapes, ("edge",)]
    return [[*shape, f"before {around[i][0]}", f"after {around[i + 2][0]}"] for i, shape in enumerate(shapes)]


def _allowed() -> np.ndarray:
    """0 where a label may follow another, else a large penalty: I only follows B or I of its kind."""
    penalty = np.zeros((len(LABELS), len(LABELS)))
    for b, label in enumerate(LABELS):
        if label[0] == "I":
            penalty[:, b] = -1e4
            penalty[b - 1:b + 1, b] = 0
    return penalty


class ChainField:
    """Weights of features and transitions; chains begin and end beside an `O` word."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def scores(self, features: list[list[str]]) -> np.ndarray:
        none = np.zeros(len(LABELS))
        return np.array([sum((self.weights.get(name, none) for name in word), none) for word in features])

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each chain by the Viterbi algorithm, all chains of a length at once."""
        by_length, best = defaultdict(list), [np.empty(0, int)] * len(chains)
        for i, chain in enumerate(chains):
            by_length[len(chain)].append(i)
        for length, members in by_length.items():
            scores = np.stack([chains[i] for i in members])
            total, back = scores[:, 0] + self.moves[0], []
            for t in range(1, length):
                ways = total[:, :, None] + self.moves
                back.append(ways.argmax(axis=1))
                total = ways.max(axis=1) + scores[:, t]
            labels = [(total + self.moves[:, 0]).argmax(axis=1)]
            for step in reversed(back):
                labels.append(step[np.arange(len(members)), labels[-1]])
            for i, row in zip(members, np.stack(labels[::-1], axis=1)):
                best[i] = row
        return best


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(chains: list[tuple[list[list[str]], list[int]]], rounds: int = 300, rate: float = 0.2,
          decay: float = 0.01) -> ChainField:
    """Maximises the penalised likelihood of the labels by gradient steps (Adam) over all chains."""
    names = {name: k for k, name in enumerate(sorted({n for words, _ in chains for word in words for n in word}))}
    size, n = len(LABELS), len(names)
    allowed, length = _allowed(), max(len(labels) for _, labels in chains) + 2
    # Every chain lies between O words and is padded with more of them, which all have no features.
    inputs, gold = np.zeros((len(chains), length, n)), np.zeros((len(chains), length), int)
    for i, (words, labels) in enumerate(chains):
        gold[i, 1:len(labels) + 1] = labels
        for t, word in enumerate(words):
            inputs[i, t + 1, [names[name] for name in word]] = 1
    only_o = np.where(inputs.any(axis=2)[:, :, None] | (np.arange(size) == 0), 0, -1e4)
    one = np.eye(size)
    seen = np.einsum("ctn,ctl->nl", inputs, one[gold])
    seen_moves = np.einsum("cta,ctb->ab", one[gold[:, :-1]], one[gold[:, 1:]])
    theta, mean, square = (np.zeros((n + size, size)) for _ in range(3))
    for step in range(1, rounds + 1):
        scores, moves = inputs @ theta[:n] + only_o, theta[n:] + allowed
        ahead, behind = [scores[:, 0]], [np.zeros((len(chains), size))]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            behind.append(_log_sum(moves + (scores[:, -t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        expected = np.einsum("ctn,ctl->nl", inputs, np.exp(ahead + behind - total))
        pairs = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[..., None]
        slope = np.r_[seen - expected, seen_moves - np.exp(pairs).sum(axis=(0, 1))] - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainField({name: theta[k] for name, k in names.items()}, theta[n:] + allowed)


def labelled_chains(sentences: list[str]) -> list[tuple[list[list[str]], list[int]]]:
    """Features and labels of the word runs of sentences with bracketed personal data."""
    chains = []
    for sentence in sentences:
        text, marks, at = "", [], 0
        for match in re.finditer(r"\[(\w+) ([^\]]+)\]", sentence):
            text += sentence[at:match.start()]
            marks.append((len(text), len(text) + len(match.group(2)), match.group(1)))
            text += match.group(2)
            at = match.end()
        text += sentence[at:]
        for run in word_runs(text):
            labels = []
            for start, end in run:
                kind = next((k for a, b, k in marks if start < b and a < end), None)
                begins = any(start <= a < end for a, *_ in marks)
                labels.append(LABELS.index(f"{'B' if begins else 'I'}-{kind}") if kind else 0)
            chains.append((_features([text[a:b] for a, b in run]), labels))
    return chains


@lru_cache(maxsize=1)
def standard_model() -> ChainField:
    return train(labelled_chains(SENTENCES))


def _model_spans(model: ChainField, texts: list[str]) -> list[list[Span]]:
    runs = [(i, run) for i, text in enumerate(texts) for run in word_runs(text)]
    labels = model.decode([model.scores(_features([texts[i][a:b] for a, b in run])) for i, run in runs])
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), row in zip(runs, labels):
        going_on = False
        for (start, end), label in zip(run, row):
            core = _CORE.search(texts[i], start, end)
            if label == 0 or core is None:
                going_on = False
                continue
            kind, inside = divmod(int(label) - 1, 2)
            # A secret may follow its name, as in KEY=...
            first = core.start() + (core.group().rfind("=") + 1 if KINDS[kind] == "secret" else 0)
            if inside and going_on:
                first = found[i].pop()[0]
            found[i].append((first, kind, core.end()))
            going_on = True
    return found


def all_spans(model: ChainField, texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans by pattern, and these with the model's."""
    marked = [text if text and _SIGNAL.search(text) else "" for text in texts]
    out = []
    for text, added in zip(marked, _model_spans(model, marked)):
        base = pattern_spans(text) if text else []
        taken = sorted((start, end) for start, _, end in base)
        new, k, reach = [], 0, 0
        for span in sorted(added):
            while k < len(taken) and taken[k][0] < span[2]:
                reach = max(reach, taken[k][1])
                k += 1
            if span[0] >= reach:
                new.append(span)
        out.append((base, sorted(base + new)))
    return out


def find(text: Column, model: ChainField | None = None) -> Column:
    """(base, spans): personal data by pattern and in all, as arrays of (kind, start, end)."""
    model = model or standard_model()

    def listed(rows: list[list[Span]]) -> pa.ListArray:
        flat = [span for row in rows for span in row]
        values = pa.StructArray.from_arrays(
            [pa.array([KINDS[kind] for _, kind, _ in flat], pa.string()), pa.array([s for s, *_ in flat], pa.int32()),
             pa.array([e for *_, e in flat], pa.int32())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)

    def of_texts(texts: pa.Array) -> pa.Array:
        found = all_spans(model, texts.to_pylist())
        return pa.StructArray.from_arrays([listed([row[k] for row in found]) for k in range(2)], ["base", "spans"])

    spans = "array<struct<kind string, start int, end int>>"
    return F.arrow_udf(of_texts, f"base {spans}, spans {spans}")(text)


def report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, n_secret, base, spans) of every row.

    The first four counts are those of the patterns, the last is that of the model.
    """
    found = docs.select("doc_id", find(F.col("text")).alias("found")).select("doc_id", "found.*")

    def count(kind: str, spans: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind, "base") for kind in PATTERN_KINDS], count("secret", "spans"), "base", "spans")
