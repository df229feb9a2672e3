"""Test each job that has a SQL equivalent against DuckDB on the edge-case tables."""

import pytest

from tallyard.plans.calendars import sql as calendar_sql
from tallyard.plans.catalog import all_jobs
from tallyard.plans.housing import sql as housing_sql
from tallyard.plans.passengers import sql as passenger_sql
from tallyard.plans.posts import sql as post_sql
from tallyard.plans.samples import sql as sample_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for module in (calendar_sql, housing_sql, passenger_sql, post_sql, sample_sql)
    for name in all_jobs()
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, rough_dir, name):
    expected = run_sql(rough_dir, SQL_BY_JOB[name])
    assert expected
    assert_same_rows(all_jobs()[name](spark, rough_dir), expected, tolerance=1e-11)
