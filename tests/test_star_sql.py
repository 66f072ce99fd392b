"""Strict-path and star-schema jobs against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from cartlens.plans import queries as q
from cartlens.plans import strict_sql as S
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("period", ["week", "day"])
def test_cohort_periods_match_sql(spark, period):
    folder = data_dir("sf0.01")
    assert_same_rows(q.cohort_retention(spark, folder, period), folder, S.cohort_retention_sql(period))


def test_jobs_write_their_tables(spark, sf0001):
    """Each job's result is read from the table it wrote."""
    for job, table in ((q.clean_light_events, "clean_events"), (q.daily_event_totals, "analytics"), (q.daily_sales, "daily_sales")):
        files = job(spark, sf0001).inputFiles()
        assert files and all(f"/{table}/" in f for f in files)
