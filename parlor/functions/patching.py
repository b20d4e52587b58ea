"""Bulk application of commands: ordered last-writer-wins per field, and result bundles.

A patch command sets some fields of one row. Applying a batch in order is the
same as taking, per (row, field), the value of the last command that set the
field. That is one grouped aggregate (`max_by` over the command order), which
Spark computes with map-side partial aggregation, so a row patched millions
of times does not gather its commands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Applied:
    """What a command job produces.

    `result` is the job's report; `rejects` holds (request_id, reason) of the
    commands that failed a check; `tables` maps table names to the new
    versions the job writes.
    """

    result: DataFrame
    rejects: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)


def last_set(value: Column, is_set: Column, order: Column) -> Column:
    """Value of the last command (by `order`) that sets the field."""
    return F.max_by(value, F.when(is_set, order))


def fold_fields(cmds: DataFrame, key: str, order: Column,
                fields: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Per key: for each field, whether any command sets it and the last value set.

    `fields` maps an output name to (value, is_set). Output columns are
    `<name>__set`, `<name>__v`, plus `commands` and `last_request_id`.
    """
    aggs = []
    for name, (value, is_set) in fields.items():
        aggs.append(F.max(is_set).alias(f"{name}__set"))
        aggs.append(last_set(value, is_set, order).alias(f"{name}__v"))
    aggs.append(F.count(F.lit(1)).alias("commands"))
    aggs.append(F.max_by(F.col("request_id"), order).alias("last_request_id"))
    aggs.append(F.max_by(F.col("requested_at"), order).alias("last_at"))
    return cmds.groupBy(key).agg(*aggs)


def merged(name: str, old: Column) -> Column:
    """The folded value where a command set the field, else the old value."""
    return F.when(F.coalesce(F.col(f"{name}__set"), F.lit(False)), F.col(f"{name}__v")).otherwise(old)


def named_rows(df: DataFrame, on: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `on` is among `keys[key]`.

    Commands name few rows of a large table, so this goes before any join that
    keeps all commands and would otherwise shuffle the whole table.
    """
    wanted = keys.select(F.col(key).alias("_named")).distinct()
    return df.join(wanted, df[on] == F.col("_named"), "left_semi")


def stable_id(*parts: Column, kind: str) -> Column:
    """A deterministic id from natural keys, formatted like a UUID, that survives reruns."""
    h = F.sha2(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
