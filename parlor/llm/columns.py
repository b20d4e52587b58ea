"""Column expressions shared by the corpus operators.

A word is a maximal run of characters other than the space and U+0009 to
U+000D.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` computed once even where `body` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_remove(parts, "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_key(text: Column) -> Column:
    """A 64-bit key of a whole text; a null text has one of its own."""
    return F.xxhash64(text, text.isNull())
