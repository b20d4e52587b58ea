"""Report jobs against independently written DuckDB statements."""

import pytest

from parlor.operators import sql
from parlor.plans import jobs
from tests.compare import assert_same, duck

REPORTS = sorted(set(sql.all_statements()) & set(dir(jobs)))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same(df, duck(small_dir), sql.statement(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), sql.statement(name))
