"""Standard report jobs: each opens the tables at a location and returns one DataFrame.

These are the entry points a scheduler calls: `(spark, location) -> DataFrame`.
The report period and dashboard day are keyword parameters; their defaults
are the standing business-year report (calendar 2024), the dashboard day
2024-12-14 and the calendar fortnight after the export.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from parlor.functions.steps import fresh_folder
from parlor.operators import accounts, history, months, replay
from parlor.operators import bookings as B
from parlor.operators import checkout as K
from parlor.operators import commissions as C
from parlor.operators import dashboard as D
from parlor.operators import giftcards as G
from parlor.operators import master as M
from parlor.operators import owner as O
from parlor.operators import maintenance as X
from parlor.operators import payroll as P
from parlor.operators import supplies as U
from parlor.sources.tables import Tables, scan_tables

REPORT_FROM = dt.date(2024, 1, 1)
REPORT_TO = dt.date(2024, 12, 31)
DASHBOARD_DAY = dt.date(2024, 12, 14)
CALENDAR_FROM = dt.date(2025, 1, 20)
CALENDAR_TO = dt.date(2025, 1, 31)
PURGE_BEFORE = dt.date(2023, 7, 1)


def tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


# ---------------------------------------------------------------- owner report

def sales_totals(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                 hi: dt.date = REPORT_TO) -> DataFrame:
    return O.sales_totals(tables(spark, location), lo, hi)


def payment_totals(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                   hi: dt.date = REPORT_TO) -> DataFrame:
    return O.payment_totals(tables(spark, location), lo, hi)


def customer_retention(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                       hi: dt.date = REPORT_TO) -> DataFrame:
    return O.customer_retention(tables(spark, location), lo, hi)


def vip_revenue(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                hi: dt.date = REPORT_TO) -> DataFrame:
    return O.vip_revenue(tables(spark, location), lo, hi)


def outcome_rates(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                  hi: dt.date = REPORT_TO) -> DataFrame:
    return O.outcome_rates(tables(spark, location), lo, hi)


def channel_mix(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                hi: dt.date = REPORT_TO) -> DataFrame:
    return O.channel_mix(tables(spark, location), lo, hi)


def duration_plan_vs_actual(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                            hi: dt.date = REPORT_TO) -> DataFrame:
    return O.duration_plan_vs_actual(tables(spark, location), lo, hi)


def service_attach_rate(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                        hi: dt.date = REPORT_TO) -> DataFrame:
    return O.service_attach_rate(tables(spark, location), lo, hi)


def upsell_rollup(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                  hi: dt.date = REPORT_TO) -> DataFrame:
    return O.upsell_rollup(tables(spark, location), lo, hi)


def owner_summary(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                  hi: dt.date = REPORT_TO) -> DataFrame:
    return O.owner_summary(tables(spark, location), lo, hi)


def revenue_trend(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                  hi: dt.date = REPORT_TO) -> DataFrame:
    return O.revenue_trend(tables(spark, location), lo, hi)


def revenue_by_category(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                        hi: dt.date = REPORT_TO) -> DataFrame:
    return O.revenue_by_category(tables(spark, location), lo, hi)


def payment_methods(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                    hi: dt.date = REPORT_TO) -> DataFrame:
    return O.payment_methods(tables(spark, location), lo, hi)


def peak_hours(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
               hi: dt.date = REPORT_TO) -> DataFrame:
    return O.peak_hours(tables(spark, location), lo, hi)


def staff_performance(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                      hi: dt.date = REPORT_TO) -> DataFrame:
    return O.staff_performance(tables(spark, location), lo, hi)


def top_services(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                 hi: dt.date = REPORT_TO) -> DataFrame:
    return O.top_services(tables(spark, location), lo, hi)


def most_profitable_services(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                             hi: dt.date = REPORT_TO) -> DataFrame:
    return O.most_profitable_services(tables(spark, location), lo, hi)


def top_canceled_services(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                          hi: dt.date = REPORT_TO) -> DataFrame:
    return O.top_canceled_services(tables(spark, location), lo, hi)


def top_customers(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                  hi: dt.date = REPORT_TO) -> DataFrame:
    return O.top_customers(tables(spark, location), lo, hi)


def walk_in_trend(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                  hi: dt.date = REPORT_TO) -> DataFrame:
    return O.walk_in_trend(tables(spark, location), lo, hi)


def gift_card_liability(spark: SparkSession, location: str) -> DataFrame:
    return O.gift_card_liability(tables(spark, location))


def reassignment_count(spark: SparkSession, location: str, lo: dt.date = DASHBOARD_DAY,
                       hi: dt.date = DASHBOARD_DAY) -> DataFrame:
    return O.reassignment_count(tables(spark, location), lo, hi)


# ---------------------------------------------------------------- dashboard

def revenue_periods(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.revenue_periods(tables(spark, location), d)


def active_customer_count(spark: SparkSession, location: str) -> DataFrame:
    return D.active_customer_count(tables(spark, location))


def day_metrics(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.day_metrics(tables(spark, location), d)


def technician_utilization(spark: SparkSession, location: str,
                           d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.technician_utilization(tables(spark, location), d)


def gift_card_day(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.gift_card_day(tables(spark, location), d)


def day_upsell(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.day_upsell(tables(spark, location), d)


def dashboard_summary(spark: SparkSession, location: str,
                      d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.dashboard_summary(tables(spark, location), d)


def status_breakdown(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.status_breakdown(tables(spark, location), d)


def top_technicians(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.top_technicians(tables(spark, location), d)


def top_services_day(spark: SparkSession, location: str, d: dt.date = DASHBOARD_DAY) -> DataFrame:
    return D.top_services_day(tables(spark, location), d)


def dashboard_series(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                     hi: dt.date = REPORT_TO) -> DataFrame:
    return D.dashboard_series(tables(spark, location), lo, hi)


# ---------------------------------------------------------------- supplies

def ingest_supplies(spark: SparkSession, location: str) -> DataFrame:
    return U.ingest_supplies(tables(spark, location)).result


def patch_supplies(spark: SparkSession, location: str) -> DataFrame:
    return U.patch_supplies(tables(spark, location)).result


def list_supplies(spark: SparkSession, location: str) -> DataFrame:
    return U.list_supplies(tables(spark, location))


def upsert_service_supplies(spark: SparkSession, location: str) -> DataFrame:
    return U.upsert_service_supplies(tables(spark, location)).result


def supply_usage(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                 hi: dt.date = REPORT_TO) -> DataFrame:
    return U.supply_usage(tables(spark, location), lo, hi)


def supply_forecast(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                    hi: dt.date = REPORT_TO) -> DataFrame:
    return U.supply_forecast(tables(spark, location), lo, hi)


def top_consumed_supplies(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                          hi: dt.date = REPORT_TO) -> DataFrame:
    return U.top_consumed_supplies(tables(spark, location), lo, hi)


# ---------------------------------------------------------------- commissions

def accrue_commissions(spark: SparkSession, location: str) -> DataFrame:
    return C.accrue_commissions(tables(spark, location)).result


def commissions_by_appointment(spark: SparkSession, location: str) -> DataFrame:
    return C.commissions_by_appointment(tables(spark, location))


def commission_summary(spark: SparkSession, location: str, lo: dt.date = REPORT_FROM,
                       hi: dt.date = REPORT_TO) -> DataFrame:
    return C.commission_summary(tables(spark, location), lo, hi)


# ---------------------------------------------------------------- customers, staff, catalog

def normalize_phones(spark: SparkSession, location: str) -> DataFrame:
    return M.normalize_phones(tables(spark, location).customers)


def list_customers(spark: SparkSession, location: str) -> DataFrame:
    return M.list_customers(tables(spark, location))


def list_staff(spark: SparkSession, location: str) -> DataFrame:
    return M.list_staff(tables(spark, location))


def list_services(spark: SparkSession, location: str) -> DataFrame:
    return M.list_services(tables(spark, location))


def ingest_customers(spark: SparkSession, location: str) -> DataFrame:
    return M.ingest_customers(tables(spark, location)).result


def patch_customers(spark: SparkSession, location: str) -> DataFrame:
    return M.patch_customers(tables(spark, location)).result


def ingest_staff(spark: SparkSession, location: str) -> DataFrame:
    return M.ingest_staff(tables(spark, location)).result


def patch_staff(spark: SparkSession, location: str) -> DataFrame:
    return M.patch_staff(tables(spark, location)).result


def ingest_services(spark: SparkSession, location: str) -> DataFrame:
    return M.ingest_services(tables(spark, location)).result


def patch_services(spark: SparkSession, location: str) -> DataFrame:
    return M.patch_services(tables(spark, location)).result


def archive_entities(spark: SparkSession, location: str) -> DataFrame:
    return M.archive_entities(tables(spark, location)).result


def search_customers(spark: SparkSession, location: str) -> DataFrame:
    return M.search_customers(tables(spark, location))


# ---------------------------------------------------------------- bookings and lines

def validate_bookings(spark: SparkSession, location: str) -> DataFrame:
    return B.validate_bookings(tables(spark, location))


def ingest_bookings(spark: SparkSession, location: str) -> DataFrame:
    return B.ingest_bookings(tables(spark, location)).result


def ingest_booking_lines(spark: SparkSession, location: str) -> DataFrame:
    return B.ingest_booking_lines(tables(spark, location))


def calendar(spark: SparkSession, location: str, lo: dt.date = CALENDAR_FROM,
             hi: dt.date = CALENDAR_TO) -> DataFrame:
    return B.calendar(tables(spark, location), lo, hi)


def recalc_totals(spark: SparkSession, location: str) -> DataFrame:
    return B.recalc_totals(tables(spark, location))


def completion_readiness(spark: SparkSession, location: str) -> DataFrame:
    return B.completion_readiness(tables(spark, location))


def add_service_lines(spark: SparkSession, location: str) -> DataFrame:
    return B.add_service_lines(tables(spark, location)).result


def patch_service_lines(spark: SparkSession, location: str) -> DataFrame:
    return B.patch_service_lines(tables(spark, location)).result


def cancel_service_lines(spark: SparkSession, location: str) -> DataFrame:
    return B.cancel_service_lines(tables(spark, location)).result


def complete_service_lines(spark: SparkSession, location: str) -> DataFrame:
    return B.complete_service_lines(tables(spark, location)).result


def reassign_service_lines(spark: SparkSession, location: str) -> DataFrame:
    return B.reassign_service_lines(tables(spark, location)).result


def apply_lifecycle_events(spark: SparkSession, location: str) -> DataFrame:
    return B.apply_lifecycle_events(tables(spark, location)).result


# ---------------------------------------------------------------- gift cards and checkout

GIFT_CARD_SECRET_KEY = "parlor.giftcards.secret"


def gift_card_secret(spark: SparkSession) -> str:
    """The caller's code secret from the session; a fresh one is kept for the session if unset."""
    secret = spark.conf.get(GIFT_CARD_SECRET_KEY, None)
    if not secret:
        secret = secrets.token_hex(16)
        spark.conf.set(GIFT_CARD_SECRET_KEY, secret)
    return secret


def issue_gift_cards(spark: SparkSession, location: str) -> DataFrame:
    return G.issue_report(tables(spark, location))


def assign_gift_card_codes(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return G.assign_gift_card_codes(t, G.issued_cards(t), gift_card_secret(spark))


def redeem_gift_cards(spark: SparkSession, location: str) -> DataFrame:
    return G.redeem_gift_cards(tables(spark, location)).result


def gift_card_statements(spark: SparkSession, location: str) -> DataFrame:
    return G.gift_card_statements(tables(spark, location))


def lookup_gift_card_codes(spark: SparkSession, location: str) -> DataFrame:
    return G.lookup_gift_card_codes(tables(spark, location))


def price_checkouts(spark: SparkSession, location: str) -> DataFrame:
    return K.price_checkouts(tables(spark, location))


def validate_checkouts(spark: SparkSession, location: str) -> DataFrame:
    return K.validate_checkouts(tables(spark, location))


def settle_checkouts(spark: SparkSession, location: str) -> DataFrame:
    return K.settle_checkouts(tables(spark, location)).result


def checkout_appointments(spark: SparkSession, location: str) -> DataFrame:
    return K.checkout_appointments(tables(spark, location))


# ---------------------------------------------------------------- payroll

def create_payroll_periods(spark: SparkSession, location: str) -> DataFrame:
    return P.create_periods(tables(spark, location)).result


def generate_payroll(spark: SparkSession, location: str) -> DataFrame:
    return P.generate_payroll(tables(spark, location)).result


def generate_payroll_lines(spark: SparkSession, location: str) -> DataFrame:
    return P.generate_payroll_lines(tables(spark, location))


def lock_payroll(spark: SparkSession, location: str) -> DataFrame:
    return P.lock_payroll(tables(spark, location)).result


def adjust_payroll(spark: SparkSession, location: str) -> DataFrame:
    return P.adjust_payroll(tables(spark, location)).result


def mark_payslips_paid(spark: SparkSession, location: str) -> DataFrame:
    return P.mark_payslips_paid(tables(spark, location)).result


def mark_periods_paid(spark: SparkSession, location: str) -> DataFrame:
    return P.mark_periods_paid(tables(spark, location)).result


def payroll_summary(spark: SparkSession, location: str) -> DataFrame:
    return P.payroll_summary(tables(spark, location))


def payroll_register(spark: SparkSession, location: str) -> DataFrame:
    return P.payroll_register(tables(spark, location))


def payslips(spark: SparkSession, location: str) -> DataFrame:
    return P.payslips(tables(spark, location))


# ---------------------------------------------------------------- maintenance

def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    return X.audit_constraints(scan_tables(spark, location, check=True))


def cascade_delete_appointments(spark: SparkSession, location: str,
                                before: dt.date = PURGE_BEFORE) -> DataFrame:
    return X.purge_canceled_before(tables(spark, location), before)["report"]


def appointment_documents(spark: SparkSession, location: str) -> DataFrame:
    return B.appointment_documents(tables(spark, location))


# ---------------------------------------------------------------- upkeep

def replay_requests(spark: SparkSession, location: str) -> DataFrame:
    return replay.replay_requests(tables(spark, location)).result


def price_overrides(spark: SparkSession, location: str) -> DataFrame:
    return history.price_overrides(tables(spark, location))


def reconcile_accounts(spark: SparkSession, location: str) -> DataFrame:
    return accounts.reconcile_accounts(tables(spark, location))


def refresh_customer_counters(spark: SparkSession, location: str) -> DataFrame:
    return accounts.refresh_customer_counters(tables(spark, location)).result


def technician_double_bookings(spark: SparkSession, location: str) -> DataFrame:
    return accounts.technician_double_bookings(tables(spark, location))


def purge_records(spark: SparkSession, location: str, periods_before: dt.date = PURGE_BEFORE) -> DataFrame:
    t = tables(spark, location)
    t = t.replace(supplies=U.current_supplies(t), service_supply_usage=U.bill_of_materials(t))
    return X.purge_records(t, X.closed_records(t, periods_before)).result


def update_month_store(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Load the log into the store at `store`; without one, a new store is made from the exported tables first."""
    t = tables(spark, location)
    if store is None:
        store = fresh_folder(spark, "month-store")
        months.create_store(t, store)
    return months.load_requests(t, store)
