"""Stored balances, totals and counters checked against, or rebuilt from, the rows they sum up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions import rules as R
from parlor.functions.asof import totals_before
from parlor.functions.patching import Applied, named_rows
from parlor.sources.tables import Tables


def reconcile_accounts(t: Tables) -> DataFrame:
    """(check_name, row_id, actual, expected, difference) of every card, ledger entry, visit and commission that does not balance."""
    entries = t.gift_card_transactions.withColumn("type", F.upper("transaction_type")).where(F.col("type").isin("ISSUE", "REDEEM"))
    signed = F.when(F.col("type") == "ISSUE", F.col("amount")).otherwise(-F.col("amount"))
    ledger = entries.groupBy(F.col("gift_card_id").alias("g_id")).agg(F.sum(signed).alias("sum"))
    visits = t.appointments.where("payment_status = 'PAID'").select("id", "grand_total")
    paid = named_rows(t.payments.where("status = 'PAID'"), "appointment_id", visits, "id").groupBy(
        F.col("appointment_id").alias("p_id")).agg(F.sum("amount").alias("sum"))
    cards = t.gift_cards.join(ledger, F.col("id") == F.col("g_id"), "left")
    earned = F.round(F.col("line_price") * F.col("commission_rate") / 100, 2)

    def check(name: str, rows: DataFrame, actual: Column, expected: Column) -> DataFrame:
        rows = rows.select(F.lit(name).alias("check_name"), F.col("id").alias("row_id"),
                           F.coalesce(actual, F.lit(0)).cast(R.SUM).alias("actual"),
                           F.coalesce(expected, F.lit(0)).cast(R.SUM).alias("expected"))
        return rows.where("actual != expected").withColumn("difference", (F.col("actual") - F.col("expected")).cast(R.SUM))

    return reduce(DataFrame.unionByName, [
        check("CARD", cards, F.col("remaining_balance"), F.col("sum")),
        check("ENTRY", entries, F.col("balance_after"), F.col("balance_before") + signed),
        check("VISIT", visits.join(paid, F.col("id") == F.col("p_id"), "left"), F.col("sum"), F.col("grand_total")),
        check("COMMISSION", t.service_commissions, F.col("commission_amount"), earned)])


def refresh_customer_counters(t: Tables) -> Applied:
    """Visit count, money spent and last visit of every customer, from their completed visits.

    A visit counts once and in full for each customer who took part.
    """
    visits = t.appointments.where("status = 'COMPLETED'").select(F.col("id").alias("v_id"), "grand_total", "start_at")
    part = t.appointment_participants.where("customer_id is not null").select("appointment_id", "customer_id").distinct()
    sums = part.join(visits, F.col("appointment_id") == F.col("v_id")).groupBy(F.col("customer_id").alias("c_id")).agg(
        F.count("*").alias("n"), F.sum("grand_total").alias("spent"), F.max("start_at").alias("last"))
    c = t.customers.join(sums, F.col("id") == F.col("c_id"), "left")
    fresh = {"visit_count": F.coalesce("n", F.lit(0)), "total_spent": F.coalesce("spent", F.lit(0)).cast(R.SUM),
             "last_visit_at": F.col("last")}
    changed = ~reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(value) for name, value in fresh.items()])
    result = c.select(F.col("id").alias("customer_id"), *[v.alias(name) for name, v in fresh.items()], changed.alias("changed"))
    kinds = {f.name: f.dataType for f in t.customers.schema.fields}
    customers = c.select(*[fresh[n].cast(kinds[n]).alias(n) if n in fresh else F.col(n) for n in t.customers.columns])
    return Applied(result, None, {"customers": customers})


def technician_double_bookings(t: Tables) -> DataFrame:
    """Visits that overlap another visit of the same technician, with how many they overlap.

    A visit overlaps all that start before its end, less those that end by its
    start. Both numbers are running counts over the technician's starts and ends
    in time order, so no two visits are ever paired.
    """
    lines = t.appointment_services.where(F.col("assigned_staff_id").isNotNull() & R.active_line("status")).select(
        F.col("assigned_staff_id").alias("staff_id"), "appointment_id").distinct()
    visits = t.appointments.where(R.active_visit("status") & (F.col("start_at") < F.col("end_at"))).select(
        F.col("id").alias("v_id"), "start_at", "end_at")
    booked = lines.join(visits, F.col("appointment_id") == F.col("v_id"))
    # An end comes before a start at the same time, as the two visits only touch.
    points = booked.select("staff_id", "appointment_id", "start_at", "end_at", F.explode(F.array(
        F.struct(F.col("end_at").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        F.struct(F.col("start_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")))).alias("p")).select("*", "p.*").drop("p")
    counted = totals_before(points, "staff_id", ["starts", "ends"], ("at", "starts"))
    others = F.sum(F.when(F.col("ends") == 1, F.col("starts_before")).otherwise(-F.col("ends_before"))) - 1
    return counted.groupBy("staff_id", "appointment_id").agg(
        F.first("start_at").alias("start_at"), F.first("end_at").alias("end_at"), others.cast("long").alias("overlapping_visits")
    ).where("overlapping_visits > 0")
