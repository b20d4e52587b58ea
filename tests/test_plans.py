"""Plan checks: date filters reach the scan, no cartesian products, no row-at-a-time Python."""

import contextlib
import io

import pytest

from parlor.plans import jobs

REPORTS = ["sales_totals", "revenue_by_category", "staff_performance", "top_services", "search_customers",
           "owner_summary", "dashboard_summary", "payment_methods", "customer_retention"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_visit_date_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan(jobs.revenue_by_category(spark, small_dir))
    assert "PushedFilters: [IsNotNull(appointment_date), GreaterThanOrEqual(appointment_date" in text


def test_payment_day_filter_is_pushed_as_a_timestamp_range(spark, small_dir):
    text = plan(jobs.payment_totals(spark, small_dir))
    assert "GreaterThanOrEqual(paid_at" in text and "LessThan(paid_at" in text


def test_search_pairs_terms_and_customers_by_equality(spark, small_dir):
    text = plan(jobs.search_customers(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_search_limits_matches_before_it_shuffles_them(spark, small_dir):
    text = plan(jobs.search_customers(spark, small_dir))
    shuffled = [ln for ln in text.splitlines() if "Exchange hashpartitioning" in ln]
    assert shuffled and not any("customer_id" in ln or "gram" in ln for ln in shuffled)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_payroll_claims_join_periods_on_days(spark, small_dir):
    text = plan(jobs.generate_payroll(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_line_scan_reads_only_the_columns_it_needs(spark, small_dir):
    text = plan(jobs.revenue_by_category(spark, small_dir))
    line_scans = [ln for ln in text.splitlines() if "appointment_services" in ln and "ReadSchema" in ln]
    assert line_scans and all("notes" not in ln and "override_reason" not in ln for ln in line_scans)
