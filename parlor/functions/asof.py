"""Values in force at the time of a request.

`carry` hands every row the last value that rows of its key up to it have set. A
key's rows are split by the hour: first the last value of each hour is carried
from hour to hour, then each hour's rows are ordered on their own. A very busy
key is therefore shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlor.functions.rules import MICROS_PER_HOUR

ORDER = ("requested_at", "request_id")
#: Rows without a time come before all requests.
BEFORE_ALL = -2**62


def carry(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """`rows` with each of `columns` replaced by its last non-null value up to the row, in request order.

    Rows of a null key are returned as they are.
    """
    hour = F.coalesce(F.floor(F.unix_micros("requested_at") / MICROS_PER_HOUR), F.lit(BEFORE_ALL))
    rows = rows.withColumn("_hour", hour)
    order = F.struct(*ORDER)
    hours = rows.groupBy(key, "_hour").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"_last_{c}") for c in columns])
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", *[F.last(f"_last_{c}", True).over(earlier).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy(key, "_hour").orderBy(*ORDER)
    found = rows.select("*", *[F.last(c, True).over(within).alias(f"_now_{c}") for c in columns])
    found = found.join(carried, [key, "_hour"], "left")
    return found.select(*[F.coalesce(f"_now_{c}", f"_before_{c}").alias(c) if c in columns else F.col(c)
                          for c in rows.columns if c != "_hour"])


def totals_before(rows: DataFrame, key: str, values: list[str], order: tuple[str, ...] = ORDER) -> DataFrame:
    """`rows` with `<value>_before` for each of `values`: its sum over earlier rows of the key, 0 for the first.

    The first column of `order` is a time. Sums of whole hours are added up
    first, then each hour's rows on their own, so a very busy key is shared by
    many tasks.
    """
    rows = rows.withColumn("_hour", F.floor(F.unix_micros(order[0]) / MICROS_PER_HOUR))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "_hour").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values]).select(
        key, "_hour", *[F.sum(f"_sum_{v}").over(earlier).alias(f"_carried_{v}") for v in values])
    within = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    columns = [c for c in rows.columns if c != "_hour"]
    found = rows.select("*", *[F.sum(v).over(within).alias(f"_within_{v}") for v in values]).join(hours, [key, "_hour"])
    return found.select(*columns, *[
        (F.coalesce(f"_carried_{v}", F.lit(0)) + F.coalesce(f"_within_{v}", F.lit(0))).alias(f"{v}_before") for v in values])
