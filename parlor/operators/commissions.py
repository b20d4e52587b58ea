"""Technician commissions: accrual on request, listings and the summary.

A commission is round(line price x staff rate / 100, 2), half up, for each
COMPLETED, staffed line of a PAID visit that has none yet. Accrual is
idempotent: a line gets at most one commission, so replaying requests adds
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions import rules as R
from parlor.functions.patching import Applied, named_rows, stable_id
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

ACCRUAL_COLUMNS = (
    "appointment_service_id", "appointment_id", "appointment_participant_id", "staff_id",
    "staff_name_snapshot", "service_id", "service_name_snapshot", "line_price",
    "commission_rate", "commission_amount", "created_at", "request_id",
)


def commission_requests(t: Tables) -> DataFrame:
    """Generate_commissions requests with the visit they name and their verdict."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "generate_commissions"),
                         {"appointmentId": Q.TEXT})
    cmds = cmds.withColumn("appointment_id", Q.field("appointmentId"))
    visits = named_rows(t.appointments, "id", cmds, "appointment_id").select(
        F.col("id").alias("v_id"), F.col("payment_status").alias("v_payment_status"))
    cmds = cmds.join(visits, F.col("appointment_id") == F.col("v_id"), "left")
    return cmds.withColumn("reason", Q.first_failure(
        (F.col("v_id").isNull(), "NOT_FOUND"),
        (F.coalesce(F.col("v_payment_status"), F.lit("")) != F.lit("PAID"), "NOT_PAID")))


def eligible_lines(t: Tables) -> DataFrame:
    """COMPLETED lines with a known staff member, with that member's rate (null as 0)."""
    staff = t.staff.select(F.col("id").alias("s_id"), F.col("commission_rate").alias("s_rate"))
    return (t.appointment_services.filter((F.col("status") == "COMPLETED")
                                          & F.col("assigned_staff_id").isNotNull())
            .join(staff, F.col("assigned_staff_id") == F.col("s_id"), "inner"))


def commission_rows(lines: DataFrame) -> DataFrame:
    """Commission columns for lines carrying `s_rate`, `created_at_cmd` and `request_id`."""
    rate = F.coalesce(F.col("s_rate"), F.lit(0)).cast("decimal(6,2)")
    amount = F.round(F.col("price_snapshot") * rate / F.lit(100), 2).cast("decimal(12,2)")
    return lines.select(
        F.col("id").alias("appointment_service_id"), "appointment_id",
        "appointment_participant_id", F.col("assigned_staff_id").alias("staff_id"),
        F.col("assigned_staff_name").alias("staff_name_snapshot"), "service_id",
        "service_name_snapshot", F.col("price_snapshot").alias("line_price"),
        rate.alias("commission_rate"), amount.alias("commission_amount"),
        F.col("created_at_cmd").alias("created_at"), "request_id")


def accrue_commissions(t: Tables, order: Column | None = None) -> Applied:
    """Accrue commissions for the visits named by accepted requests.

    The first accepted request for a visit, by `order` (else by request time),
    creates all of its rows; later requests for the same visit add nothing.
    """
    cmds = commission_requests(t)
    first = (cmds.filter(F.col("reason").isNull())
             .groupBy("appointment_id")
             .agg(F.min_by(F.struct("requested_at", "request_id"), Q.order_key() if order is None else order).alias("first")))
    lines = (eligible_lines(t)
             .join(first.withColumnRenamed("appointment_id", "f_appointment_id"),
                   F.col("appointment_id") == F.col("f_appointment_id"), "inner")
             .join(t.service_commissions.select("appointment_service_id"),
                   F.col("id") == F.col("appointment_service_id"), "left_anti")
             .withColumn("created_at_cmd", F.col("first.requested_at"))
             .withColumn("request_id", F.col("first.request_id")))
    new = commission_rows(lines)
    table_rows = new.select(
        stable_id(F.col("appointment_service_id"), kind="commission").alias("id"),
        "appointment_id", "appointment_service_id", "appointment_participant_id", "staff_id",
        "staff_name_snapshot", "service_id", "service_name_snapshot", "line_price",
        "commission_rate", "commission_amount", F.lit(None).cast("string").alias("note"),
        F.lit(None).cast("string").alias("payroll_period_id"), "created_at")
    commissions = t.service_commissions.unionByName(table_rows)
    return Applied(new, Q.rejects(cmds), {"service_commissions": commissions,
                                          "new_commissions": table_rows})


def all_commissions(t: Tables) -> DataFrame:
    """Exported commissions plus those the request log accrues."""
    return accrue_commissions(t).tables["service_commissions"]


def commissions_by_appointment(t: Tables) -> DataFrame:
    """Commission rows of the visits that commission requests name, oldest first."""
    named = (Q.body_fields(Q.commands(t.api_requests, "generate_commissions"),
                           {"appointmentId": Q.TEXT})
             .select(Q.field("appointmentId").alias("n_id")).filter(F.col("n_id").isNotNull())
             .distinct())
    applied = accrue_commissions(t)
    exported = t.service_commissions.select(F.col("id").alias("commission_id"), "*").drop("id")
    new = applied.tables["new_commissions"].select(
        F.lit(None).cast("string").alias("commission_id"), "*").drop("id")
    rows = exported.unionByName(new).join(named, F.col("appointment_id") == F.col("n_id"),
                                          "left_semi")
    return rows.select(
        "appointment_id", "commission_id", "appointment_service_id", "staff_id",
        "staff_name_snapshot", "service_name_snapshot", "line_price", "commission_rate",
        "commission_amount", "created_at",
    ).orderBy("appointment_id", "created_at", "appointment_service_id")


def commission_summary(t: Tables, lo: dt.date, hi: dt.date, staff_id: str | None = None) -> DataFrame:
    """Commissions of visits dated lo..hi per (staff id, name snapshot); no status filter."""
    visits = (t.appointments.filter(R.date_in("appointment_date", lo, hi))
              .select(F.col("id").alias("v_id")))
    c = t.service_commissions
    if staff_id is not None:
        c = c.filter(F.col("staff_id") == F.lit(staff_id))
    c = c.join(visits, F.col("appointment_id") == F.col("v_id"), "left_semi")
    return (c.groupBy("staff_id", F.col("staff_name_snapshot").alias("staff_name"))
            .agg(F.count(F.lit(1)).alias("service_count"),
                 R.money_sum("line_price").alias("gross_sales"),
                 R.money_sum("commission_amount").alias("total_commission"))
            .orderBy(F.col("total_commission").desc(), F.col("staff_id").asc(),
                     F.col("staff_name").asc()))
