"""The API request log as a source of commands.

Every write or lookup call is one row: `request_id`, `requested_at` (the
call's time, which decides the order commands apply in), `received_at` (log
arrival), `kind`, `target_id`, `actor_staff_id` and a camelCase JSON `body`.
Retries repeat a row exactly, so each request id is taken once.

Bodies distinguish an absent field from an explicit null. `body_fields`
parses the body once with a typed schema (a value of the wrong JSON type
parses to null for that field only) and adds, per field, whether the key is
present and whether its raw JSON value is non-null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER = ("requested_at", "request_id")

# JSON field types used by request bodies.
TEXT = T.StringType()
BOOL = T.BooleanType()
NUM = T.DecimalType(30, 10)
INT = T.LongType()


def order_key(prefix: str = "") -> Column:
    """Sortable struct of (requested_at, request_id): the order commands apply in."""
    return F.struct(F.col(prefix + "requested_at").alias("t"), F.col(prefix + "request_id").alias("r"))


def commands(requests: DataFrame, kinds: str | Iterable[str]) -> DataFrame:
    """Requests of the given kinds, one row per request id."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    return requests.filter(F.col("kind").isin(kinds)).dropDuplicates(["request_id"])


def body_fields(df: DataFrame, fields: Mapping[str, T.DataType], *, into: str = "b") -> DataFrame:
    """Parse `body` into struct column `into` with the given JSON field types.

    Also adds `into_keys`, the array of top-level keys; use `has`, `given`
    and `raw` for presence tests.
    """
    schema = T.StructType([T.StructField(k, v, True) for k, v in fields.items()])
    return (df.withColumn(into, F.from_json("body", schema))
              .withColumn(f"{into}_keys", F.json_object_keys("body")))


def field(name: str, into: str = "b") -> Column:
    return F.col(f"{into}.{name}")


def has(name: str, into: str = "b") -> Column:
    """The key is present in the body, with any value including null."""
    return F.coalesce(F.array_contains(F.col(f"{into}_keys"), F.lit(name)), F.lit(False))


def raw(name: str, path_prefix: str = "$.") -> Column:
    """Raw JSON text of a top-level body field; null when absent or JSON null."""
    return F.get_json_object(F.col("body"), f"{path_prefix}{name}")


def given(name: str, into: str = "b") -> Column:
    """Present with a non-null value (of any JSON type)."""
    return has(name, into) & raw(name).isNotNull()


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that fails, or null when all pass."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in checks],
                      F.lit(None).cast("string"))


def rejects(df: DataFrame, reason: str = "reason") -> DataFrame:
    """(request_id, reason) of rejected commands."""
    return df.filter(F.col(reason).isNotNull()).select("request_id", F.col(reason).alias("reason"))
