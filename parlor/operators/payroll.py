"""Payroll: periods, payroll runs, payslips, adjustments and payments.

Payroll requests (generate, adjust, mark a payslip paid, mark a period paid)
apply together in request order. Every rule reduces to grouped aggregates
over that order:

* a run is accepted when it is the first for its period, the period is known
  and was not LOCKED or PAID when it arrived;
* a commission is claimed by the first accepted run whose period contains its
  creation date (periods may overlap); the date range join is an equi-join
  on dates, each run's period exploded into its days;
* a payslip exists for requests after its run; the last adjustment and the
  last payslip payment win; a period payment pays what was still unpaid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlor.functions import rules as R
from parlor.functions.patching import Applied
from parlor.operators.commissions import all_commissions
from parlor.session import require_checkpoint_dir
from parlor.sources import requests as Q
from parlor.sources.tables import Tables

SUM = "decimal(18,2)"
CLOSED = ("LOCKED", "PAID")
_PAYROLL_KINDS = ("generate_payroll", "adjust_payslip", "mark_payslip_paid", "mark_period_paid")
_BODY = {"payrollPeriodId": Q.TEXT, "staffId": Q.TEXT, "tipAmount": Q.NUM, "bonus": Q.NUM,
         "deduction": Q.NUM, "paymentMethod": Q.TEXT, "paymentNote": Q.TEXT}


# ---------------------------------------------------------------- periods

def create_periods(t: Tables) -> Applied:
    """Add OPEN periods (end on or after start; overlap allowed)."""
    cmds = Q.body_fields(Q.commands(t.api_requests, "create_payroll_period"),
                         {"startDate": T.DateType(), "endDate": T.DateType(), "note": Q.TEXT})
    reason = Q.first_failure(
        (Q.field("startDate").isNull() | Q.field("endDate").isNull(), "MISSING_DATES"),
        (Q.field("endDate") < Q.field("startDate"), "INVALID_RANGE"))
    cmds = cmds.withColumn("reason", reason)
    new = cmds.filter(F.col("reason").isNull()).select(
        F.col("target_id").alias("id"), Q.field("startDate").alias("start_date"),
        Q.field("endDate").alias("end_date"), F.lit("OPEN").alias("status"),
        Q.field("note").alias("note"), F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"))
    periods = t.payroll_periods.unionByName(new)
    listing = (periods.select(F.col("id").alias("period_id"), "start_date", "end_date", "status",
                              "note", "created_at")
               .orderBy(F.col("start_date").desc(), F.col("created_at").desc(), F.col("period_id")))
    return Applied(listing, Q.rejects(cmds), {"payroll_periods": periods})


# ---------------------------------------------------------------- the payroll state

@dataclass
class PayrollState:
    periods: DataFrame        # final periods (payroll_periods schema)
    runs: DataFrame           # accepted runs: period_id, run_order, requested_at, request_id
    claims: DataFrame         # claimed commissions with period_id
    generated: DataFrame      # payslips as generated
    payslips: DataFrame       # payslips after all requests
    adjusted: DataFrame       # payslip keys with an accepted adjustment
    marked: DataFrame         # payslip keys with an accepted payslip payment
    period_marks: DataFrame   # per period paid by request: payslips_marked, payslips_total
    rejects: DataFrame


def _money(c: Column) -> Column:
    return F.round(F.coalesce(c, F.lit(0)), 2).try_cast(SUM)


def payroll_state(t: Tables) -> PayrollState:
    """The payroll after all payroll requests.

    The payroll requests and the claimed commissions are small next to the
    tables they come from and are read by many branches; each is checkpointed
    once so the request log and commission table are scanned once per run.
    """
    require_checkpoint_dir(t.spark)
    periods = create_periods(t).tables["payroll_periods"].checkpoint()
    cmds = Q.body_fields(Q.commands(t.api_requests, list(_PAYROLL_KINDS)), _BODY)
    cmds = (cmds.withColumn("period_id", Q.field("payrollPeriodId"))
                .withColumn("staff_id", Q.field("staffId"))
                .withColumn("order", Q.order_key()))
    known = periods.select(F.col("id").alias("p_id"), F.col("status").alias("p_status"),
                           "start_date", "end_date")
    cmds = cmds.join(known, F.col("period_id") == F.col("p_id"), "left")
    is_gen = F.col("kind") == "generate_payroll"
    is_period_mark = F.col("kind") == "mark_period_paid"

    # A run is accepted when it is its period's first, the period was not
    # closed on export, and no period payment came before it.
    firsts = (cmds.filter(F.col("p_id").isNotNull()).groupBy(F.col("period_id").alias("f_period"))
              .agg(F.min(F.when(is_gen, F.col("order"))).alias("first_gen"),
                   F.min(F.when(is_period_mark, F.col("order"))).alias("first_mark")))
    cmds = cmds.join(firsts, F.col("period_id") == F.col("f_period"), "left")
    run_ok = (is_gen & F.col("p_id").isNotNull() & (F.col("order") == F.col("first_gen"))
              & ~F.coalesce(F.col("p_status").isin(*CLOSED), F.lit(False))
              & (F.col("first_mark").isNull() | (F.col("first_mark") > F.col("order"))))
    cmds = cmds.withColumn("run_ok", run_ok).drop("b_keys").checkpoint()
    run_ok = F.col("run_ok")
    runs = cmds.filter(run_ok).select("period_id", F.col("order").alias("run_order"),
                                      "requested_at", "request_id", "start_date", "end_date")

    # Claims: each run's period exploded to days, equi-joined on creation date.
    # A period that ends before it starts has no days and claims nothing.
    days = runs.filter("start_date <= end_date").select("period_id", "run_order",
                       F.explode(F.sequence("start_date", "end_date")).alias("day"))
    comm = all_commissions(t).filter(F.col("payroll_period_id").isNull())
    claims = (comm.join(days, R.utc_date("created_at") == F.col("day"), "inner")
              .groupBy("appointment_service_id")
              .agg(F.min_by(F.struct("period_id", "run_order"), "run_order").alias("run"),
                   F.first(F.struct("appointment_id", "staff_id", "service_name_snapshot",
                                    "line_price", "commission_amount")).alias("c"))
              .select("appointment_service_id", F.col("run.period_id").alias("period_id"),
                      F.col("run.run_order").alias("run_order"), "c.appointment_id", "c.staff_id",
                      "c.service_name_snapshot", "c.line_price", "c.commission_amount")).checkpoint()
    generated = claims.groupBy("period_id", "staff_id").agg(
        F.first("run_order").alias("run_order"),
        F.count(F.lit(1)).alias("total_services"),
        _money(F.sum("line_price")).alias("total_revenue"),
        _money(F.sum("commission_amount")).alias("commission_amount"))

    # Requests naming a payslip: it must exist when they arrive.
    slip_cmds = cmds.filter(F.col("kind").isin("adjust_payslip", "mark_payslip_paid"))
    slip_cmds = slip_cmds.join(
        generated.select(F.col("period_id").alias("g_period"), F.col("staff_id").alias("g_staff"),
                         F.col("run_order").alias("g_order")),
        (F.col("period_id") == F.col("g_period")) & (F.col("staff_id") == F.col("g_staff")), "left")
    slip_cmds = slip_cmds.withColumn("reason", Q.first_failure(
        (F.col("g_order").isNull() | (F.col("g_order") > F.col("order")), "NOT_FOUND"),
        (R.overflows(*[(Q.field(n), R.to_money(Q.field(n))) for n in ("tipAmount", "bonus", "deduction")]), "INVALID_NUMBER")))
    ok_slip = slip_cmds.filter(F.col("reason").isNull())
    adj = ok_slip.filter(F.col("kind") == "adjust_payslip").groupBy("period_id", "staff_id").agg(
        F.max_by(F.struct(_money(Q.field("tipAmount")).alias("tip_amount"),
                          _money(Q.field("bonus")).alias("bonus"),
                          _money(Q.field("deduction")).alias("deduction")), "order").alias("a"))
    pay = ok_slip.filter(F.col("kind") == "mark_payslip_paid").groupBy("period_id", "staff_id").agg(
        F.max_by(F.struct(Q.field("paymentMethod").alias("payment_method"),
                          Q.field("paymentNote").alias("payment_note"),
                          F.col("requested_at").alias("payment_date"),
                          F.col("order").alias("o")), "order").alias("m"),
        F.min("order").alias("first_slip_mark"))

    # Period payments: known periods only; the first one pays what is unpaid.
    pm = cmds.filter(is_period_mark).withColumn("reason", Q.first_failure(
        (F.col("p_id").isNull(), "NOT_FOUND")))
    ok_pm = pm.filter(F.col("reason").isNull())
    period_paid = ok_pm.groupBy("period_id").agg(
        F.min_by(F.col("requested_at"), F.col("order")).alias("pm_at"),
        F.min("order").alias("pm_order"))

    gen_reasons = cmds.filter(is_gen).withColumn("reason", Q.first_failure(
        (F.col("p_id").isNull(), "NOT_FOUND"), (~run_ok, "PERIOD_CLOSED")))
    rejects = (Q.rejects(gen_reasons).unionByName(Q.rejects(slip_cmds)).unionByName(Q.rejects(pm)))

    slips = (generated.join(adj, ["period_id", "staff_id"], "left")
             .join(pay, ["period_id", "staff_id"], "left")
             .join(period_paid, "period_id", "left"))
    tip = F.coalesce(F.col("a.tip_amount"), F.lit(0)).cast(SUM)
    bonus = F.coalesce(F.col("a.bonus"), F.lit(0)).cast(SUM)
    deduction = F.coalesce(F.col("a.deduction"), F.lit(0)).cast(SUM)
    period_marks_it = F.col("pm_order").isNotNull() & (
        F.col("first_slip_mark").isNull() | (F.col("first_slip_mark") > F.col("pm_order")))
    paid = F.col("m").isNotNull() | F.col("pm_order").isNotNull()
    payslips = slips.select(
        "period_id", "staff_id", "total_services", "total_revenue", "commission_amount",
        tip.alias("tip_amount"), bonus.alias("bonus"), deduction.alias("deduction"),
        (F.col("commission_amount") + tip + bonus - deduction).cast(SUM).alias("net_pay"),
        F.when(paid, F.lit("PAID")).otherwise(F.lit("PENDING")).alias("status"),
        F.col("m.payment_method").alias("payment_method"),
        F.col("m.payment_note").alias("payment_note"),
        F.coalesce(F.col("m.payment_date"), F.when(period_marks_it, F.col("pm_at"))).alias("payment_date"),
        period_marks_it.alias("paid_by_period"))

    p = periods
    fin = (p.join(runs.select(F.col("period_id").alias("r_period"), F.col("requested_at").alias("r_at")),
                  p["id"] == F.col("r_period"), "left")
           .join(period_paid.select(F.col("period_id").alias("m_period"), "pm_at"),
                 p["id"] == F.col("m_period"), "left"))
    status = (F.when(F.col("m_period").isNotNull(), F.lit("PAID"))
              .when(F.col("r_period").isNotNull(), F.lit("LOCKED")).otherwise(p["status"]))
    final_periods = fin.select(*[status.alias("status") if n == "status" else
                                 (F.coalesce(F.greatest("r_at", "pm_at"), p["updated_at"]).alias(n)
                                  if n == "updated_at" else p[n]) for n in p.columns])
    period_marks = (period_paid.join(
        payslips.groupBy(F.col("period_id").alias("s_period")).agg(
            R.count_if(F.col("paid_by_period")).alias("payslips_marked"),
            F.count(F.lit(1)).alias("payslips_total")),
        F.col("period_id") == F.col("s_period"), "left")
        .select("period_id", F.lit("PAID").alias("status"),
                F.coalesce(F.col("payslips_marked"), F.lit(0)).alias("payslips_marked"),
                F.coalesce(F.col("payslips_total"), F.lit(0)).alias("payslips_total")))
    return PayrollState(final_periods, runs, claims, generated, payslips.drop("paid_by_period"),
                        adj.select("period_id", "staff_id"), pay.select("period_id", "staff_id"),
                        period_marks, rejects)


PAYSLIP_COLUMNS = ("period_id", "staff_id", "total_services", "total_revenue", "commission_amount",
                   "tip_amount", "bonus", "deduction", "net_pay", "status")


# ---------------------------------------------------------------- runs, payslips and payments

def generate_payroll(t: Tables) -> Applied:
    """Payslips as generated by accepted runs (PENDING, no adjustments)."""
    s = payroll_state(t)
    zero = F.lit(0).cast(SUM)
    out = s.generated.select("period_id", "staff_id", "total_services", "total_revenue",
                             "commission_amount", zero.alias("tip_amount"), zero.alias("bonus"),
                             zero.alias("deduction"), F.col("commission_amount").alias("net_pay"),
                             F.lit("PENDING").alias("status"))
    return Applied(out, s.rejects, {"payroll_staff": s.payslips})


def generate_payroll_lines(t: Tables) -> DataFrame:
    """One payslip line per claimed commission."""
    c = payroll_state(t).claims
    return c.select("period_id", "staff_id", "appointment_id", "appointment_service_id",
                    F.col("service_name_snapshot").alias("service_name"),
                    F.col("line_price").alias("service_price"),
                    F.col("commission_amount").alias("commission"))


def lock_payroll(t: Tables) -> Applied:
    """Each accepted run locks its period and stamps the commissions it claimed."""
    s = payroll_state(t)
    counts = s.claims.groupBy("period_id").agg(
        F.countDistinct("staff_id").alias("staff_count"), F.count(F.lit(1)).alias("claimed_commissions"))
    out = (s.runs.select("period_id").join(counts, "period_id", "left")
           .select("period_id", F.lit("LOCKED").alias("status"),
                   F.coalesce(F.col("staff_count"), F.lit(0)).alias("staff_count"),
                   F.coalesce(F.col("claimed_commissions"), F.lit(0)).alias("claimed_commissions")))
    comm = all_commissions(t)
    stamp = s.claims.select(F.col("appointment_service_id").alias("k"), F.col("period_id").alias("pp"))
    stamped = comm.join(stamp, comm["appointment_service_id"] == F.col("k"), "left").select(
        *[F.coalesce(F.col("pp"), comm[n]).alias(n) if n == "payroll_period_id" else comm[n]
          for n in comm.columns])
    return Applied(out, s.rejects, {"payroll_periods": s.periods, "service_commissions": stamped})


def adjust_payroll(t: Tables) -> Applied:
    """Tip, bonus and deduction overwritten together; net pay recomputed."""
    s = payroll_state(t)
    out = s.payslips.join(s.adjusted, ["period_id", "staff_id"], "left_semi").select(*PAYSLIP_COLUMNS)
    return Applied(out, s.rejects, {"payroll_staff": s.payslips})


def mark_payslips_paid(t: Tables) -> Applied:
    """Single payslips paid with method, note and payment time; the last request wins."""
    s = payroll_state(t)
    out = s.payslips.join(s.marked, ["period_id", "staff_id"], "left_semi").select(
        "period_id", "staff_id", "status", "payment_method", "payment_note", "payment_date")
    return Applied(out, s.rejects, {"payroll_staff": s.payslips})


def mark_periods_paid(t: Tables) -> Applied:
    """Periods paid from any state; their unpaid payslips become paid."""
    s = payroll_state(t)
    return Applied(s.period_marks, s.rejects, {"payroll_periods": s.periods,
                                               "payroll_staff": s.payslips})


def payroll_summary(t: Tables) -> DataFrame:
    """Per period, payslip count and totals; zeros without payslips."""
    s = payroll_state(t)
    agg = s.payslips.groupBy(F.col("period_id").alias("s_period")).agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.sum("total_services").alias("total_services"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("commission_amount").alias("total_commission"),
        F.sum("tip_amount").alias("total_tip"), F.sum("bonus").alias("total_bonus"),
        F.sum("deduction").alias("total_deduction"), F.sum("net_pay").alias("total_net_pay"),
        R.count_if(F.col("status") == "PAID").alias("paid_count"),
        R.count_if(F.col("status") != "PAID").alias("unpaid_count"))
    p = s.periods.join(agg, F.col("id") == F.col("s_period"), "left")

    def z(c: str, dtype: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)

    return p.select(F.col("id").alias("period_id"), "start_date", "end_date", "status",
                    z("staff_count", "long"), z("total_services", "long"), z("total_revenue", SUM),
                    z("total_commission", SUM), z("total_tip", SUM), z("total_bonus", SUM),
                    z("total_deduction", SUM), z("total_net_pay", SUM), z("paid_count", "long"),
                    z("unpaid_count", "long")).orderBy(F.col("start_date").desc(), "period_id")


def _with_staff_name(t: Tables, slips: DataFrame) -> DataFrame:
    staff = t.staff.select(F.col("id").alias("st_id"), "first_name", "last_name")
    return (slips.join(staff, F.col("staff_id") == F.col("st_id"), "left")
            .withColumn("staff_name", F.concat_ws(" ", "first_name", "last_name")))


def payroll_register(t: Tables) -> DataFrame:
    """Every payslip with the technician's current name, highest net pay first."""
    s = payroll_state(t)
    return (_with_staff_name(t, s.payslips)
            .select(*PAYSLIP_COLUMNS, "staff_name", "payment_method", "payment_date")
            .orderBy(F.col("net_pay").desc(), F.col("commission_amount").desc(), "period_id",
                     "staff_id"))


def payslips(t: Tables) -> DataFrame:
    """Each payslip as one document with period dates and its commission lines.

    Lines are ordered by service name (unnamed ones last), then line id.
    """
    s = payroll_state(t)
    lines = s.claims.groupBy(F.col("period_id").alias("l_period"), F.col("staff_id").alias("l_staff")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("service_name_snapshot").isNull().alias("unnamed"),
            F.col("service_name_snapshot").alias("service_name"),
            F.col("appointment_service_id").alias("appointment_service_id"),
            F.col("appointment_id").alias("appointment_id"),
            F.col("line_price").alias("service_price"),
            F.col("commission_amount").alias("commission")))).alias("ls"))
    docs = (_with_staff_name(t, s.payslips)
            .join(s.periods.select(F.col("id").alias("pp_id"), "start_date", "end_date",
                                   F.col("status").alias("period_status")),
                  F.col("period_id") == F.col("pp_id"), "left")
            .join(lines, (F.col("period_id") == F.col("l_period")) & (F.col("staff_id") == F.col("l_staff")),
                  "left"))
    ordered = F.transform(F.coalesce(F.col("ls"), F.array()), lambda x: F.struct(
        x["appointment_id"].alias("appointment_id"),
        x["appointment_service_id"].alias("appointment_service_id"),
        x["service_name"].alias("service_name"), x["service_price"].alias("service_price"),
        x["commission"].alias("commission")))
    return docs.select("period_id", "start_date", "end_date", "period_status", "staff_name",
                       "staff_id", "total_services", "total_revenue", "commission_amount",
                       "tip_amount", "bonus", "deduction", "net_pay", "status",
                       ordered.alias("lines"))
