"""Daily dashboard for one date, and the same summary for every day of a range.

Dashboard line metrics (utilization, upsell, top technicians and services)
take active lines of the day's visits whatever the visit's status; revenue takes
active visits. Gift-card money is aggregated per table, never over a join of
cards with transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions import rules as R
from parlor.operators import owner as O
from parlor.sources.tables import Tables


def _week_bounds(d: dt.date) -> tuple[dt.date, dt.date]:
    start = d - dt.timedelta(days=d.weekday())
    return start, start + dt.timedelta(days=6)


def _month_bounds(d: dt.date) -> tuple[dt.date, dt.date]:
    start = d.replace(day=1)
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, nxt - dt.timedelta(days=1)


def revenue_periods(t: Tables, d: dt.date) -> DataFrame:
    """active-visit revenue of the day, its Monday-based week and its month, in one scan."""
    ws, we = _week_bounds(d)
    ms, me = _month_bounds(d)
    v = t.appointments.filter(R.date_in("appointment_date", min(ws, ms), max(we, me))
                              & R.active_visit("status"))
    dd = F.col("appointment_date")
    return v.agg(
        R.money_sum_if(dd == F.lit(d), "grand_total").alias("day_revenue"),
        R.money_sum_if(R.date_in(dd, ws, we), "grand_total").alias("week_revenue"),
        R.money_sum_if(R.date_in(dd, ms, me), "grand_total").alias("month_revenue"),
    )


def active_customer_count(t: Tables) -> DataFrame:
    """Customers whose is_active is true."""
    return t.customers.agg(R.count_if(R.is_true("is_active")).alias("total_customers"))


def _day_metric_measures() -> list[Column]:
    gt = F.col("grand_total")
    walk_in = F.coalesce(F.col("source") == "WALK_IN", F.lit(False))
    return [
        F.count(F.lit(1)).alias("total_appointments"),
        F.coalesce(F.sum(F.when(gt != 0, gt)).cast("double") / F.nullif(R.count_if(gt != 0), F.lit(0)), F.lit(0.0)).alias("average_ticket"),
        R.count_if(walk_in).alias("walk_in_count"),
        R.count_if(~walk_in).alias("booked_count"),
        R.count_if(R.is_true("has_private_booking")).alias("private_booking_count"),
        R.count_if(F.col("payment_status") == "UNPAID").alias("unpaid_count"),
        R.count_if(F.col("payment_status") == "PARTIAL").alias("partial_count"),
        R.count_if((F.col("status") == "CANCELED")
                   & (R.utc_date("updated_at") == F.col("appointment_date")))
        .alias("same_day_cancellation_count"),
    ]


def _not_no_show() -> Column:
    return F.coalesce(F.col("status"), F.lit("")) != F.lit("NO_SHOW")


def day_metrics(t: Tables, d: dt.date) -> DataFrame:
    """The day's visits except NO_SHOW (CANCELED included)."""
    v = t.appointments.filter((F.col("appointment_date") == F.lit(d)) & _not_no_show())
    return v.agg(*_day_metric_measures())


def _technician_count(t: Tables) -> DataFrame:
    staff = t.staff.filter(R.is_true("is_active") & F.col("role").isin(*R.UTILIZATION_ROLES))
    return staff.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("technicians"))


def _day_lines(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """active lines of visits dated lo..hi, any visit status, with the visit date as `date`."""
    v = t.appointments.filter(R.date_in("appointment_date", lo, hi)).select(
        F.col("id").alias("v_id"), F.col("appointment_date").alias("date"))
    return (t.appointment_services.filter(R.active_line("status"))
            .join(v, F.col("appointment_id") == F.col("v_id"), "inner"))


def _utilization(booked: Column, technicians: Column) -> Column:
    return R.ratio_half_up(booked, technicians * F.lit(480), 2, 100, "decimal(10,2)")


def technician_utilization(t: Tables, d: dt.date) -> DataFrame:
    """100 x staffed active-line minutes / (480 x active OWNER, MANAGER, TECHNICIAN staff), uncapped."""
    booked = (_day_lines(t, d, d).filter(F.col("assigned_staff_id").isNotNull())
              .agg(F.coalesce(F.sum("duration_min_snapshot"), F.lit(0)).alias("booked")))
    return (booked.crossJoin(_technician_count(t))
            .select(_utilization(F.col("booked"), F.col("technicians")).alias("utilization_pct")))


def gift_card_day(t: Tables, d: dt.date) -> DataFrame:
    """Cards sold and redemptions on the day, plus current liability; each table on its own."""
    sold = (t.gift_cards.filter(R.ts_on_dates("created_at", d, d))
            .agg(R.money_sum("initial_balance").alias("sold")))
    redeemed = (t.gift_card_transactions
                .filter(R.ts_on_dates("created_at", d, d)
                        & (F.upper("transaction_type") == "REDEEM"))
                .agg(R.money_sum("amount").alias("redeemed")))
    outstanding = O.gift_card_liability(t).withColumnRenamed("liability", "outstanding")
    return sold.crossJoin(redeemed).crossJoin(outstanding)


def day_upsell(t: Tables, d: dt.date) -> DataFrame:
    """Upsold active lines of the day's visits, any visit status."""
    lines = _day_lines(t, d, d).filter(R.is_true("is_upsell"))
    return lines.agg(F.count(F.lit(1)).alias("upsell_count"),
                     R.money_sum("price_snapshot").alias("upsell_revenue"))


DASHBOARD_COLUMNS = (
    "date", "day_revenue", "week_revenue", "month_revenue", "total_customers",
    "total_appointments", "average_ticket", "walk_in_count", "booked_count",
    "private_booking_count", "unpaid_count", "partial_count", "same_day_cancellation_count",
    "utilization_pct", "sold", "redeemed", "outstanding", "upsell_count", "upsell_revenue",
    "reassigned_lines",
)


def dashboard_summary(t: Tables, d: dt.date) -> DataFrame:
    """The one-row daily summary, present even for an empty day.

    The day's lines are aggregated once for utilization and upsell together.
    """
    staffed = F.col("assigned_staff_id").isNotNull()
    upsell = R.is_true("is_upsell")
    lines = _day_lines(t, d, d).agg(
        F.coalesce(F.sum(F.when(staffed, F.col("duration_min_snapshot"))), F.lit(0)).alias("booked"),
        R.count_if(upsell).alias("upsell_count"),
        R.money_sum_if(upsell, "price_snapshot").alias("upsell_revenue"))
    utilization = (lines.crossJoin(_technician_count(t))
                   .select(_utilization(F.col("booked"), F.col("technicians")).alias("utilization_pct"),
                           "upsell_count", "upsell_revenue"))
    parts = [
        revenue_periods(t, d), active_customer_count(t), day_metrics(t, d), utilization,
        gift_card_day(t, d), O.reassignment_count(t, d, d),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.withColumn("date", F.lit(d)).select(*DASHBOARD_COLUMNS)


def status_breakdown(t: Tables, d: dt.date) -> DataFrame:
    """The day's visits per stored status (null is UNKNOWN)."""
    return (t.appointments.filter(F.col("appointment_date") == F.lit(d))
            .groupBy(F.coalesce(F.col("status"), F.lit("UNKNOWN")).alias("status"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("status").asc()))


def top_technicians(t: Tables, d: dt.date, k: int = 10) -> DataFrame:
    """Staffed active lines of the day per technician (id, display name)."""
    lines = O.staffed_lines_named(t, _day_lines(t, d, d))
    groups = lines.groupBy(F.col("assigned_staff_id").alias("staff_id"), "staff_name").agg(
        F.count(F.lit(1)).alias("service_count"),
        R.money_sum("price_snapshot").alias("revenue"),
        F.coalesce(F.sum("duration_min_snapshot"), F.lit(0)).cast("long").alias("booked_minutes"))
    order = [F.col("revenue").desc(), F.col("service_count").desc(),
             F.col("staff_id").asc_nulls_last(), F.col("staff_name").asc_nulls_last()]
    return O._ranked(groups, order, k).select("rank", "staff_id", "staff_name", "service_count",
                                              "revenue", "booked_minutes")


def top_services_day(t: Tables, d: dt.date, k: int = 10) -> DataFrame:
    """active lines of the day per service (id, name snapshot, category)."""
    groups = _day_lines(t, d, d).groupBy(
        "service_id", F.col("service_name_snapshot").alias("service_name"),
        O._category().alias("category")).agg(
        F.count(F.lit(1)).alias("service_count"), R.money_sum("price_snapshot").alias("revenue"))
    return O._ranked(groups, O._service_order(), k).select(
        "rank", "service_id", "service_name", "category", "service_count", "revenue")


def dashboard(t: Tables, d: dt.date) -> dict[str, DataFrame]:
    """The whole daily dashboard as named lazy DataFrames."""
    return {
        "summary": dashboard_summary(t, d),
        "status_breakdown": status_breakdown(t, d),
        "top_technicians": top_technicians(t, d),
        "top_services": top_services_day(t, d),
    }


def dashboard_series(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """The daily summary for every date of lo..hi in one job.

    Each measure is grouped once by its own key (visit date, week start, month
    start, card creation date, ...) and joined to a calendar of the range, so
    the work does not grow with the number of days.
    """
    ws_lo, _ = _week_bounds(lo)
    _, we_hi = _week_bounds(hi)
    ms_lo, _ = _month_bounds(lo)
    _, me_hi = _month_bounds(hi)
    spine = t.spark.sql(
        f"SELECT explode(sequence(DATE'{lo.isoformat()}', DATE'{hi.isoformat()}', "
        f"INTERVAL 1 DAY)) AS date")
    spine = (spine.withColumn("week", F.date_trunc("week", "date").cast("date"))
                  .withColumn("month", F.trunc("date", "month")))

    aa = t.appointments.filter(R.date_in("appointment_date", min(ws_lo, ms_lo), max(we_hi, me_hi))
                               & R.active_visit("status"))
    day_rev = aa.groupBy(F.col("appointment_date").alias("date")).agg(
        F.sum("grand_total").alias("day_revenue"))
    week_rev = aa.groupBy(F.date_trunc("week", "appointment_date").cast("date").alias("week")).agg(
        F.sum("grand_total").alias("week_revenue"))
    month_rev = aa.groupBy(F.trunc("appointment_date", "month").alias("month")).agg(
        F.sum("grand_total").alias("month_revenue"))

    metrics = (t.appointments.filter(R.date_in("appointment_date", lo, hi) & _not_no_show())
               .groupBy(F.col("appointment_date").alias("date")).agg(*_day_metric_measures()))

    lines = _day_lines(t, lo, hi)
    line_day = lines.groupBy("date").agg(
        F.sum(F.when(F.col("assigned_staff_id").isNotNull(), F.col("duration_min_snapshot")))
        .alias("booked"),
        R.count_if(R.is_true("is_upsell")).alias("upsell_count"),
        F.sum(F.when(R.is_true("is_upsell"), F.col("price_snapshot"))).alias("upsell_revenue"))

    sold = (t.gift_cards.filter(R.ts_on_dates("created_at", lo, hi))
            .groupBy(R.utc_date("created_at").alias("date"))
            .agg(F.sum("initial_balance").alias("sold")))
    redeemed = (t.gift_card_transactions
                .filter(R.ts_on_dates("created_at", lo, hi)
                        & (F.upper("transaction_type") == "REDEEM"))
                .groupBy(R.utc_date("created_at").alias("date"))
                .agg(F.sum("amount").alias("redeemed")))
    reassigned = (t.appointment_services.filter(R.ts_on_dates("overridden_at", lo, hi))
                  .groupBy(R.utc_date("overridden_at").alias("date"))
                  .agg(F.count(F.lit(1)).alias("reassigned_lines")))

    constants = (active_customer_count(t).crossJoin(_technician_count(t))
                 .crossJoin(O.gift_card_liability(t).withColumnRenamed("liability", "outstanding")))

    out = (spine.join(day_rev, "date", "left").join(week_rev, "week", "left")
           .join(month_rev, "month", "left").join(metrics, "date", "left")
           .join(line_day, "date", "left").join(sold, "date", "left")
           .join(redeemed, "date", "left").join(reassigned, "date", "left")
           .crossJoin(constants))

    def z(c: str, dtype: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)

    return out.select(
        "date",
        z("day_revenue", R.SUM), z("week_revenue", R.SUM), z("month_revenue", R.SUM),
        "total_customers",
        z("total_appointments", "long"),
        F.coalesce(F.col("average_ticket"), F.lit(0.0)).alias("average_ticket"),
        z("walk_in_count", "long"), z("booked_count", "long"), z("private_booking_count", "long"),
        z("unpaid_count", "long"), z("partial_count", "long"),
        z("same_day_cancellation_count", "long"),
        _utilization(F.coalesce(F.col("booked"), F.lit(0)), F.col("technicians"))
        .alias("utilization_pct"),
        z("sold", R.SUM), z("redeemed", R.SUM), "outstanding",
        z("upsell_count", "long"), z("upsell_revenue", R.SUM), z("reassigned_lines", "long"),
    ).orderBy("date")
