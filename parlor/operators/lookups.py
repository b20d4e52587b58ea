"""Bulk point reads: a table of keys answered by one semi join, with the misses reported.

The service behind the exports read one service, line, participant, card or
period per call. Here a whole table of keys is resolved at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.sources.tables import Tables


def lookup_by_keys(df: DataFrame, keys: DataFrame, on: str, key: str = "key") -> dict[str, DataFrame]:
    """Rows of `df` whose `on` column is among `keys[key]`, and the keys with no row."""
    k = keys.select(F.col(key).alias("_key")).distinct()
    found = df.join(k, df[on] == F.col("_key"), "left_semi")
    missing = k.join(df.select(F.col(on).alias("_hit")), F.col("_key") == F.col("_hit"), "left_anti")
    return {"found": found, "missing": missing.withColumnRenamed("_key", key)}


def participants_with_visit(t: Tables, keys: DataFrame, key: str = "key") -> dict[str, DataFrame]:
    """Participants by id, each with its visit's status and discount."""
    visits = t.appointments.select(F.col("id").alias("v_id"), F.col("status").alias("appointment_status"),
                                   F.col("discount").alias("appointment_discount"))
    p = t.appointment_participants.join(visits, F.col("appointment_id") == F.col("v_id"), "left").drop("v_id")
    return lookup_by_keys(p, keys, "id", key)


def cards_by_code(t: Tables, codes: DataFrame, key: str = "key") -> dict[str, DataFrame]:
    """Gift cards by exact code (case and spaces matter)."""
    return lookup_by_keys(t.gift_cards, codes, "code", key)
