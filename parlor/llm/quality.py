"""Quality rules as a short-circuit cascade.

Every rule rejects documents for one reason. `order_rules` measures on a
sample what each rule costs and how much it rejects, and `passes` tests the
rules in that order, so a document that a cheap, strict rule rejects never
reaches a dear one. The order changes the time taken, never a verdict.

A null text counts as an empty one, and texts of any length are read whole. Rows are judged one by one: repeated rows,
null ids and further columns have no effect.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.steps import written
from parlor.llm.columns import BLANKS, bound, count_words, without, words

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000
SAMPLE_SEED = 8


def word_chars(text: Column) -> Column:
    """Code points that belong to words."""
    return F.char_length(without(F.coalesce(text, F.lit("")), BLANKS)).cast("long")


def symbols(text: Column) -> Column:
    """Characters of markup and tables rather than prose."""
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(without(text, SYMBOLS))).cast("long")


def _lines_with_words(text: Column) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return bound(_lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside a window of three words that the text holds twice or more.

    Windows are compared by 64-bit hashes. Only a text with an equal pair
    sorts its windows to find where they lie.
    """
    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        shared = bound(placed, lambda p: F.filter(
            p, lambda x, i: F.coalesce(x.h == F.get(p, i - 1).h, F.lit(False))
            | F.coalesce(x.h == F.get(p, i + 1).h, F.lit(False))))
        starts = F.sort_array(F.transform(shared, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts, start,
            lambda s, at: F.struct((s.n + at + 3 - F.greatest(at, s.end)).alias("n"), (at + 3).alias("end")),
            lambda s: s.n)

    found = bound(words(text), windows)
    return bound(found, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                 .otherwise(covered(h))).cast("long")


@dataclass(frozen=True)
class Measures:
    """The measures that rules compare; each is computed only where a rule reads it."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column
    n_lines: Column
    n_exclaims: Column


def measure(text: Column) -> Measures:
    filled = F.coalesce(text, F.lit(""))
    return Measures(count_words(text), word_chars(text), symbols(text), duplicate_lines(text),
                    repeated_words(text), F.size(_lines_with_words(text)).cast("long"),
                    (F.char_length(filled) - F.char_length(without(filled, "!"))).cast("long"))


@dataclass(frozen=True)
class Rule:
    """`rejects` tells from a text's measures whether the rule rejects it."""

    name: str
    rejects: Callable[[Measures], Column]


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    # Markup or table debris: on average more than one symbol for every three words.
    Rule("symbols", lambda m: 3 * m.n_symbols > m.n_words),
    Rule("duplicate_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    # Keyboard noise and glued words; prose of any alphabet with spaces averages 3 to 10.
    Rule("word_length", lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words)),
    Rule("shouting", lambda m: 2 * m.n_exclaims > m.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """`rules` by falling rejection per second, measured on about `sample_rows` rows from all over `docs`."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    # So few rows fit one task, whose time then compares the rules alone.
    sample = written(docs.select(F.col(text).alias("text")).sample(share, seed=SAMPLE_SEED).repartition(1), "rule-sample")
    rows = sample.count()
    worth = {}
    for rule in rules:
        trial = sample.agg(F.count_if(rule.rejects(measure(F.col("text")))))
        began = time.perf_counter()
        rejected = trial.first()[0]
        worth[rule.name] = (rejected + 1) / (rows + 2) / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(measures: Measures, rules: Sequence[Rule]) -> Column:
    """True where no rule rejects; a rule is only tested where all before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measures), False).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass every rule, with their columns unchanged."""
    ordered = order_rules(docs, rules, text)
    found = measure(docs[text])
    # Most rules compare with the number of words, which is counted once.
    return docs.where(bound(found.n_words, lambda n: passes(replace(found, n_words=n), ordered)))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every row: doc_id, the measures, base_failed and kept.

    `base_failed` tells whether the text is too short or repetitive; `kept`
    whether it passes the whole cascade. The measures are returned for every
    row, so the cascade here reads them instead of computing its own.
    """
    ordered = order_rules(docs, rules)
    found = measure(F.col("text"))
    measured = docs.select("doc_id", *[column.alias(name) for name, column in vars(found).items()])
    known = Measures(**{name: F.col(name) for name in vars(found)})
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (TOO_SHORT.rejects(known) | REPETITIVE.rejects(known)).alias("base_failed"),
        passes(known, ordered).alias("kept"))
