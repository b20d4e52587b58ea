"""Owner report over an inclusive date range of visit dates.

Each block is one aggregate over the visits of the range (and their lines,
participants or payments). Blocks that read the same grain share one scan in
`owner_summary`. Report ranges are on `appointment_date` unless noted, so the
date filter reaches the Parquet scan of `appointments`.

Active visits and active lines follow the rules of
`parlor.functions.rules`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlor.functions import rules as R
from parlor.functions.patching import named_rows
from parlor.sources.tables import Tables


# ---------------------------------------------------------------- shared frames

def visits_in(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    return t.appointments.filter(R.date_in("appointment_date", lo, hi))


def lines_of_visits(t: Tables, visits: DataFrame, visit_cols: tuple[str, ...] = ()) -> DataFrame:
    """Lines joined to the given visits; visit columns come prefixed with `v_`."""
    v = visits.select(F.col("id").alias("v_id"), *[F.col(c).alias(f"v_{c}") for c in visit_cols])
    return t.appointment_services.join(v, F.col("appointment_id") == F.col("v_id"), "inner")


def active_lines_in(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """active lines of active visits in range."""
    aa = visits_in(t, lo, hi).filter(R.active_visit("status")).select("id")
    return (t.appointment_services.filter(R.active_line("status"))
            .join(aa.withColumnRenamed("id", "v_id"), F.col("appointment_id") == F.col("v_id"),
                  "left_semi"))


# ---------------------------------------------------------------- block measures

def _sales_measures() -> list[Column]:
    aa = R.active_visit("status")
    return [
        F.count(F.lit(1)).alias("total_appointments"),
        R.money_sum_if(aa, "service_total").alias("gross_sales"),
        R.money_sum_if(aa, F.coalesce(F.col("discount"), F.lit(0))).alias("discount_total"),
        R.money_sum_if(aa, "tax_total").alias("tax_total"),
        R.money_sum_if(aa, "tip_total").alias("tip_total"),
        R.money_sum_if(aa, "grand_total").alias("net_revenue"),
    ]


def _outcome_measures() -> list[Column]:
    n = F.count(F.lit(1))
    completed = R.count_if(F.col("status") == "COMPLETED")
    canceled = R.count_if(F.col("status") == "CANCELED")
    no_show = R.count_if(F.col("status") == "NO_SHOW")
    return [
        completed.alias("completed_count"),
        canceled.alias("canceled_count"),
        no_show.alias("no_show_count"),
        R.ratio_half_up(completed, n, 2, 100, "decimal(7,2)").alias("completion_rate"),
        R.ratio_half_up(canceled, n, 2, 100, "decimal(7,2)").alias("cancellation_rate"),
        R.money_sum_if(F.col("status") == "NO_SHOW",
                       F.col("service_total") - F.coalesce(F.col("discount"), F.lit(0)))
        .alias("lost_revenue"),
    ]


def _channel_measures() -> list[Column]:
    walk_in = F.coalesce(F.col("source") == "WALK_IN", F.lit(False))
    private = R.active_visit("status") & R.is_true("has_private_booking")
    return [
        R.count_if(walk_in).alias("walk_in_count"),
        R.count_if(~walk_in).alias("booked_count"),
        R.count_if(private).alias("private_booking_count"),
        R.money_sum_if(private, "grand_total").alias("private_booking_revenue"),
    ]


def _actual_minutes_measure() -> Column:
    timed = (R.active_visit("status") & F.col("actual_start_at").isNotNull()
             & F.col("actual_end_at").isNotNull())
    micros = F.coalesce(F.sum(F.when(timed, F.unix_micros("actual_end_at")
                                     - F.unix_micros("actual_start_at"))), F.lit(0))
    return R.div_half_up(micros, F.lit(60_000_000)).cast("long").alias("actual_minutes")


def _visit_block(visits: DataFrame) -> DataFrame:
    return visits.agg(*_sales_measures(), *_outcome_measures(), *_channel_measures(),
                      _actual_minutes_measure())


def _line_block(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Planned minutes (active lines, any visit status) and upsell (active lines of active visits)."""
    lines = lines_of_visits(t, visits_in(t, lo, hi), ("status",)).filter(R.active_line("status"))
    upsell = R.active_visit("v_status") & R.is_true("is_upsell")
    return lines.agg(
        F.coalesce(F.sum("duration_min_snapshot"), F.lit(0)).cast("long").alias("planned_minutes"),
        R.count_if(upsell).alias("upsell_count"),
        R.money_sum_if(upsell, "price_snapshot").alias("upsell_revenue"),
    )


# ---------------------------------------------------------------- summary blocks

def sales_totals(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Visit count and active-visit money totals of the range, stored totals as they are."""
    return visits_in(t, lo, hi).agg(*_sales_measures())


def payment_totals(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Money collected (PAID) and refunded or voided, by calendar date of paid_at."""
    p = t.payments.filter(R.ts_on_dates("paid_at", lo, hi))
    return p.agg(
        R.money_sum_if(F.col("status") == "PAID", "amount").alias("payments_collected"),
        R.money_sum_if(F.col("status").isin("VOIDED", "REFUNDED"), "amount").alias("refunds_voids"),
    )


def _retention_parts(t: Tables, lo: dt.date, hi: dt.date) -> tuple[DataFrame, DataFrame]:
    new = t.customers.filter(R.ts_on_dates("created_at", lo, hi)).agg(
        F.count(F.lit(1)).alias("new_customers"))
    visits = t.appointments.select(F.col("id").alias("v_id"), "appointment_date",
                                   F.col("status").alias("v_status"))
    per_customer = (
        t.appointment_participants.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "appointment_id")
        .join(visits, F.col("appointment_id") == F.col("v_id"), "inner")
        .groupBy("customer_id")
        .agg(F.min("appointment_date").alias("first_visit"),
             F.max(F.when(R.date_in("appointment_date", lo, hi) & R.active_visit("v_status"),
                          F.lit(True)).otherwise(F.lit(False))).alias("served"))
        .filter(F.col("served"))
    )
    served = F.count(F.lit(1))
    returning = R.count_if(F.col("first_visit") < F.lit(lo))
    block = per_customer.agg(
        served.alias("served_customers"),
        returning.alias("returning_customers"),
        R.ratio_half_up(returning, served, 2, 100, "decimal(7,2)").alias("retention_rate"),
    )
    return new, block


def customer_retention(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """New customers (created in range), served customers and how many had visited before."""
    new, block = _retention_parts(t, lo, hi)
    return new.crossJoin(block)


def vip_revenue(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Revenue of active visits in range with at least one VIP participant, each visit once."""
    vip = t.appointment_participants.filter(R.is_true("is_vip_snapshot")).select("appointment_id")
    v = (visits_in(t, lo, hi).filter(R.active_visit("status"))
         .join(vip, F.col("id") == F.col("appointment_id"), "left_semi"))
    return v.agg(R.money_sum("grand_total").alias("vip_revenue"))


def outcome_rates(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Completed, canceled and no-show counts and rates; revenue lost to no-shows."""
    return visits_in(t, lo, hi).agg(*_outcome_measures())


def channel_mix(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Walk-in versus booked visits, and active-visit private-booking visits and revenue."""
    return visits_in(t, lo, hi).agg(*_channel_measures())


def duration_plan_vs_actual(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Planned minutes of active lines against actual minutes of timed active visits."""
    planned = _line_block(t, lo, hi).select("planned_minutes")
    actual = visits_in(t, lo, hi).agg(_actual_minutes_measure())
    return planned.crossJoin(actual)


def _attach_block(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    aa = visits_in(t, lo, hi).filter(R.active_visit("status")).select(F.col("id").alias("v_id"))
    participants = (t.appointment_participants.select("id", "appointment_id")
                    .join(aa, F.col("appointment_id") == F.col("v_id"), "left_semi"))
    # Lines are counted per participant before the join (aggregate before join).
    per_participant = (named_rows(t.appointment_services, "appointment_participant_id", participants, "id")
                       .filter(R.active_line("status") & F.col("appointment_participant_id").isNotNull())
                       .groupBy("appointment_participant_id").agg(F.count(F.lit(1)).alias("n")))
    joined = participants.join(per_participant,
                               F.col("id") == F.col("appointment_participant_id"), "left")
    n_lines = F.coalesce(F.sum("n"), F.lit(0))
    n_part = F.count(F.lit(1))
    return joined.agg(R.ratio_half_up(n_lines, n_part, 2, 1, "decimal(10,2)").alias("attach_rate"))


def service_attach_rate(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """active lines per participant of active visits in range (participants without lines count)."""
    return _attach_block(t, lo, hi)


def upsell_rollup(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Count and revenue of upsold active lines on active visits in range."""
    lines = active_lines_in(t, lo, hi).filter(R.is_true("is_upsell"))
    return lines.agg(F.count(F.lit(1)).alias("upsell_count"),
                     R.money_sum("price_snapshot").alias("upsell_revenue"))


def gift_card_liability(t: Tables) -> DataFrame:
    """Remaining balance of ACTIVE cards, current state."""
    return (t.gift_cards.filter(F.col("status") == "ACTIVE")
            .agg(R.money_sum("remaining_balance").alias("liability")))


def reassignment_count(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Lines whose overridden_at date lies in lo..hi, any status."""
    return (t.appointment_services.filter(R.ts_on_dates("overridden_at", lo, hi))
            .agg(F.count(F.lit(1)).alias("reassigned_lines")))


OWNER_SUMMARY_COLUMNS = (
    "date_from", "date_to", "total_appointments", "gross_sales", "discount_total", "tax_total",
    "tip_total", "net_revenue", "payments_collected", "refunds_voids", "new_customers",
    "served_customers", "returning_customers", "retention_rate", "vip_revenue",
    "completed_count", "canceled_count", "no_show_count", "completion_rate",
    "cancellation_rate", "lost_revenue", "walk_in_count", "booked_count",
    "private_booking_count", "private_booking_revenue", "planned_minutes", "actual_minutes",
    "attach_rate", "upsell_count", "upsell_revenue", "gift_card_liability", "reassigned_lines",
)


def owner_summary(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """The owner report's one-row summary.

    One aggregate per grain (visits, lines, participants, payments, customers,
    cards), each producing exactly one row, combined side by side.
    """
    visit_block = _visit_block(visits_in(t, lo, hi))
    new, retention = _retention_parts(t, lo, hi)
    parts = [
        visit_block,
        payment_totals(t, lo, hi),
        new, retention,
        vip_revenue(t, lo, hi),
        _line_block(t, lo, hi),
        _attach_block(t, lo, hi),
        gift_card_liability(t).withColumnRenamed("liability", "gift_card_liability"),
        reassignment_count(t, lo, hi),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    out = out.withColumn("date_from", F.lit(lo)).withColumn("date_to", F.lit(hi))
    return out.select(*OWNER_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- report tables

def revenue_trend(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per visit date, active-visit revenue and visit count; days without visits are absent."""
    return (visits_in(t, lo, hi).filter(R.active_visit("status"))
            .groupBy(F.col("appointment_date").alias("date"))
            .agg(R.money_sum("grand_total").alias("revenue"),
                 F.count(F.lit(1)).alias("appointment_count"))
            .orderBy("date"))


def _category(c: str = "category_snapshot") -> Column:
    return F.coalesce(F.col(c), F.lit("Uncategorized"))


def _line_measures() -> list[Column]:
    revenue = R.money_sum("price_snapshot")
    cost = R.money_sum("supply_charge_snapshot")
    return [
        F.count(F.lit(1)).alias("service_count"),
        revenue.alias("revenue"),
        cost.alias("supply_cost"),
        (revenue - cost).cast(R.SUM).alias("profit"),
    ]


def revenue_by_category(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """active lines of active visits per category snapshot (null is Uncategorized)."""
    return (active_lines_in(t, lo, hi).groupBy(_category().alias("category"))
            .agg(*_line_measures())
            .orderBy(F.col("revenue").desc(), F.col("category").asc()))


def payment_methods(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """PAID tenders per upper-cased method (null is UNKNOWN), by paid_at date."""
    p = t.payments.filter((F.col("status") == "PAID") & R.ts_on_dates("paid_at", lo, hi))
    return (p.groupBy(F.coalesce(F.upper("method"), F.lit("UNKNOWN")).alias("method"))
            .agg(F.count(F.lit(1)).alias("count"), R.money_sum("amount").alias("amount"))
            .orderBy(F.col("amount").desc(), F.col("count").desc(), F.col("method").asc()))


def peak_hours(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """active visits and revenue per hour of start_at."""
    return (visits_in(t, lo, hi).filter(R.active_visit("status"))
            .groupBy(R.utc_hour("start_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("appointment_count"),
                 R.money_sum("grand_total").alias("revenue"))
            .orderBy("hour"))


def _commission_per_line(t: Tables, lines: DataFrame) -> DataFrame:
    return (named_rows(t.service_commissions, "appointment_service_id", lines, "id").groupBy("appointment_service_id")
            .agg(F.sum("commission_amount").alias("line_commission")))


def staffed_lines_named(t: Tables, lines: DataFrame) -> DataFrame:
    """Staffed lines with `staff_name`: the snapshot, else the staff row's name."""
    staff = t.staff.select(F.col("id").alias("s_id"), F.col("first_name").alias("s_first"),
                           F.col("last_name").alias("s_last"))
    return (lines.filter(F.col("assigned_staff_id").isNotNull())
            .join(staff, F.col("assigned_staff_id") == F.col("s_id"), "left")
            .withColumn("staff_name", R.staff_display_name("assigned_staff_name", "s_first", "s_last")))


def staff_performance(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per technician (id, display name) lines, revenue, minutes, yield and commission."""
    lines = staffed_lines_named(t, active_lines_in(t, lo, hi))
    lines = lines.join(_commission_per_line(t, lines), F.col("id") == F.col("appointment_service_id"), "left")
    minutes = F.coalesce(F.sum("duration_min_snapshot"), F.lit(0)).cast("long")
    rev_cents = F.coalesce(F.sum(R.cents("price_snapshot")), F.lit(0))
    n = F.count(F.lit(1))
    out = lines.groupBy(F.col("assigned_staff_id").alias("staff_id"), "staff_name").agg(
        n.alias("service_count"),
        R.money_sum("price_snapshot").alias("revenue"),
        minutes.alias("booked_minutes"),
        R.ratio_half_up(rev_cents * F.lit(60), minutes * F.lit(100), 2, 1, R.SUM)
        .alias("revenue_per_hour"),
        R.ratio_half_up(rev_cents, n * F.lit(100), 2, 1, R.SUM).alias("average_ticket"),
        R.money_sum_if(R.is_true("is_private_booking"), "price_snapshot").alias("private_revenue"),
        R.money_sum("line_commission").alias("commission"),
    )
    return out.orderBy(F.col("revenue").desc(), F.col("service_count").desc(),
                       F.col("staff_id").asc(), F.col("staff_name").asc())


def _ranked(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Top-k by `order` with a 1-based `rank`; k=None keeps every row."""
    w = Window.orderBy(*order)
    if k is None:
        return df.withColumn("rank", F.row_number().over(w)).orderBy("rank")
    return (df.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(w)).orderBy("rank"))


def _service_groups(lines: DataFrame) -> DataFrame:
    return lines.groupBy("service_id", F.col("service_name_snapshot").alias("service_name"),
                         _category().alias("category")).agg(*_line_measures())


def _service_order() -> list[Column]:
    return [F.col("revenue").desc(), F.col("service_count").desc(),
            F.col("service_id").asc_nulls_last(), F.col("service_name").asc_nulls_last(),
            F.col("category").asc_nulls_last()]


def top_services(t: Tables, lo: dt.date, hi: dt.date, k: int | None = 15) -> DataFrame:
    """Services (id, name snapshot, category) by revenue of active lines on active visits."""
    ranked = _ranked(_service_groups(active_lines_in(t, lo, hi)), _service_order(), k)
    return ranked.select("rank", "service_id", "service_name", "category", "service_count",
                         "revenue", "supply_cost", "profit")


def most_profitable_services(t: Tables, lo: dt.date, hi: dt.date, k: int = 10,
                             pool: int | None = 15) -> DataFrame:
    """The top `pool` services by revenue re-ranked by profit; ties keep revenue order."""
    top = top_services(t, lo, hi, pool).withColumnRenamed("rank", "revenue_rank")
    ranked = _ranked(top, [F.col("profit").desc(), F.col("revenue_rank").asc()], k)
    return ranked.select("rank", "service_id", "service_name", "category", "service_count",
                         "revenue", "supply_cost", "profit")


def top_canceled_services(t: Tables, lo: dt.date, hi: dt.date, k: int = 10) -> DataFrame:
    """CANCELED lines of visits in range (any visit status) per service."""
    lines = (t.appointment_services.filter(F.col("status") == "CANCELED")
             .join(visits_in(t, lo, hi).select(F.col("id").alias("v_id")),
                   F.col("appointment_id") == F.col("v_id"), "left_semi"))
    groups = lines.groupBy("service_id", F.col("service_name_snapshot").alias("service_name")).agg(
        F.count(F.lit(1)).alias("cancel_count"),
        R.money_sum("price_snapshot").alias("canceled_revenue"))
    order = [F.col("cancel_count").desc(), F.col("canceled_revenue").desc(),
             F.col("service_id").asc_nulls_last(), F.col("service_name").asc_nulls_last()]
    return _ranked(groups, order, k).select("rank", "service_id", "service_name",
                                            "cancel_count", "canceled_revenue")


def top_customers(t: Tables, lo: dt.date, hi: dt.date, k: int = 10) -> DataFrame:
    """Customers (or GUEST by name) credited the whole total of each active-visit visit they joined."""
    aa = (visits_in(t, lo, hi).filter(R.active_visit("status"))
          .select(F.col("id").alias("v_id"), F.col("grand_total").alias("v_total")))
    p = t.appointment_participants.join(aa, F.col("appointment_id") == F.col("v_id"), "inner")
    groups = p.groupBy(F.coalesce(F.col("customer_id"), F.lit("GUEST")).alias("customer_id"),
                       F.col("customer_name_snapshot").alias("customer_name")).agg(
        F.countDistinct("appointment_id").alias("visits"),
        R.money_sum("v_total").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("visits").desc(),
             F.col("customer_id").asc_nulls_last(), F.col("customer_name").asc_nulls_last()]
    return _ranked(groups, order, k).select("rank", "customer_id", "customer_name", "visits",
                                            "revenue")


def walk_in_trend(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per visit date, walk-in and booked counts over all statuses."""
    walk_in = F.coalesce(F.col("source") == "WALK_IN", F.lit(False))
    return (visits_in(t, lo, hi).groupBy(F.col("appointment_date").alias("date"))
            .agg(R.count_if(walk_in).alias("walk_in"), R.count_if(~walk_in).alias("booked"))
            .orderBy("date"))


def owner_report(t: Tables, lo: dt.date, hi: dt.date) -> dict[str, DataFrame]:
    """The whole owner report as named lazy DataFrames."""
    return {
        "summary": owner_summary(t, lo, hi),
        "revenue_trend": revenue_trend(t, lo, hi),
        "revenue_by_category": revenue_by_category(t, lo, hi),
        "payment_methods": payment_methods(t, lo, hi),
        "peak_hours": peak_hours(t, lo, hi),
        "staff_performance": staff_performance(t, lo, hi),
        "top_services": top_services(t, lo, hi),
        "most_profitable_services": most_profitable_services(t, lo, hi),
        "top_canceled_services": top_canceled_services(t, lo, hi),
        "top_customers": top_customers(t, lo, hi),
        "walk_in_trend": walk_in_trend(t, lo, hi),
    }
