"""A store of visits, participants and service lines split by month of the visit.

Every table is a folder with one subfolder a month, so reports on a few months
read only those, and a load of the request log rewrites only the months that
it changes. Rows without a visit or a date have a month of their own, null.

A load first writes down all its changes, then participants and lines, and the
visits last. New rows have ids made from their booking's, so a load that was
cut short can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions.patching import named_rows
from parlor.functions.steps import written
from parlor.operators import bookings as B
from parlor.operators.maintenance import write_months
from parlor.sources import requests as Q
from parlor.sources import schemas
from parlor.sources.tables import Tables

CHILDREN = ("appointment_participants", "appointment_services")
STORED = (*CHILDREN, "appointments")
# The request that booked a visit; null for exported visits.
BOOKED_BY = "booked_by_request"


def read_store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored tables, each with its `month`; visits also tell which request booked them."""
    found = {}
    for table in STORED:
        schema = T.StructType(list(schemas.EXPORTED[table].fields))
        if table == "appointments":
            schema = schema.add(BOOKED_BY, "long")
        found[table] = spark.read.schema(schema.add("month", "date")).parquet(f"{folder}/{table}")
    return found


def _dated(visits: DataFrame) -> DataFrame:
    return visits.withColumn("month", F.trunc("appointment_date", "month"))


def _dated_by_visit(rows: DataFrame, visits: DataFrame) -> DataFrame:
    months = visits.groupBy(F.col("id").alias("_visit")).agg(F.min("month").alias("month"))
    return rows.join(months, F.col("appointment_id") == F.col("_visit"), "left").drop("_visit")


def create_store(t: Tables, folder: str) -> None:
    """Write the exported tables to a new store."""
    visits = _dated(t.appointments)
    write_months(visits.withColumn(BOOKED_BY, F.lit(None).cast("long")), f"{folder}/appointments")
    for table in CHILDREN:
        write_months(_dated_by_visit(t[table], visits), f"{folder}/{table}")


def _new_rows(t: Tables, visits: DataFrame) -> dict[str, DataFrame]:
    """Rows that the log's accepted bookings add, without those whose id is null or stored already.

    Of several bookings with one id the first request counts.
    """
    verdicts = written(B.booking_verdicts(t), "booking-verdicts")
    accepted = verdicts.where("reason is null and target_id is not null")
    stored = named_rows(visits, "id", accepted, "target_id").select(F.col("id").alias("target_id"))
    first = (accepted.join(stored, "target_id", "left_anti").groupBy("target_id").agg(F.min(Q.order_key()).alias("first"))
             .select(F.col("first.r").alias("request_id")))
    nothing = {table: t.spark.createDataFrame([], schemas.EXPORTED[table]) for table in STORED}
    bookings = verdicts.join(first, "request_id", "left_semi")
    made = B.ingest_bookings(t.replace(**nothing), bookings).tables
    booked_by = bookings.select(F.col("target_id").alias("id"), F.col("request_id").alias(BOOKED_BY))
    new = {"appointments": written(_dated(made["appointments"]).join(booked_by, "id"), "new-visits")}
    for table in CHILDREN:
        new[table] = written(_dated_by_visit(made[table], new["appointments"]), f"new-{table}")
    return new


def _events(t: Tables, store: dict[str, DataFrame]) -> DataFrame:
    """What accepted check-ins, starts and completions leave of each visit stored before this log.

    A visit that this very log booked in an earlier load is left as it is.
    """
    judged = B.lifecycle_verdicts(t.replace(**store), Q.commands(t.api_requests, B.LIFECYCLE_KINDS))
    booked = store["appointments"].where(F.col(BOOKED_BY).isNotNull())
    booked_here = named_rows(booked, BOOKED_BY, t.api_requests.where("kind = 'create_booking'"), "request_id")
    accepted = judged.where("reason is null").join(
        booked_here.select(F.col("id").alias("target_id")), "target_id", "left_anti")
    return written(B.lifecycle_state(accepted), "visit-events")


def _with_events(visits: DataFrame, events: DataFrame) -> DataFrame:
    values = {**B.lifecycle_values(), "updated_at": F.col("last_event_at")}
    hit = F.col("_visit").isNotNull()
    joined = visits.join(events.withColumnRenamed("appointment_id", "_visit"), F.col("id") == F.col("_visit"), "left")
    return joined.select(*[F.when(hit, values[name]).otherwise(F.col(name)).alias(name) if name in values else name
                           for name in visits.columns])


def _in_months(months: list) -> Column:
    dated = F.col("month").isin([month for month in months if month is not None])
    return F.coalesce(dated, F.lit(False)) | (F.col("month").isNull() & F.lit(None in months))


def load_requests(t: Tables, folder: str) -> DataFrame:
    """Load the log's bookings and visit events into the store at `folder`.

    Returns, per table and month with rows, the rows held, added and updated,
    and whether the month was rewritten. Loading the same log again changes no
    stored row: its bookings are known and its events give the same values.
    """
    store = read_store(t.spark, folder)
    new, events = _new_rows(t, store["appointments"]), _events(t, store)
    met = named_rows(store["appointments"], "id", events, "appointment_id")
    none, one = F.lit(0).cast("long"), F.count(F.lit(1))
    changes = written(reduce(DataFrame.unionByName, [
        *[new[table].groupBy(F.lit(table).alias("table_name"), "month").agg(one.alias("added")).withColumn("updated", none)
          for table in STORED],
        met.groupBy(F.lit("appointments").alias("table_name"), "month").agg(one.alias("updated")).withColumn("added", none),
    ]), "month-changes")
    for table in STORED:
        # One value a month at most.
        months = [row.month for row in changes.where(F.col("table_name") == table).select("month").distinct().collect()]
        if months:
            held = store[table].where(_in_months(months)).join(new[table].select("id"), "id", "left_anti")
            held = _with_events(held, events) if table == "appointments" else held
            write_months(held.unionByName(new[table]), f"{folder}/{table}")
    counts = [rows.groupBy(F.lit(table).alias("table_name"), "month").agg(one.alias("row_count"))
              for table, rows in read_store(t.spark, folder).items()]
    report = reduce(DataFrame.unionByName, counts).unionByName(changes, allowMissingColumns=True)
    total = [F.coalesce(F.sum(name), none).alias(name) for name in ("row_count", "added", "updated")]
    return written(report.groupBy("table_name", "month").agg(*total).where("row_count > 0")
                   .withColumn("rewritten", F.col("added") + F.col("updated") > 0), "month-report")
