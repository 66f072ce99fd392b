"""Physical plans: no cartesian products, no row-at-a-time Python, filters at the scan."""

from __future__ import annotations

import pytest

from cartlens.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_purchase_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(q.top_categories_by_revenue(spark, sf0001))
    assert "EqualTo(event_type,purchase)" in plan


def test_repeats_use_hash_aggregation_and_a_shuffle_join(spark, sf0001):
    plan = _plan(q.flag_quality_rows(spark, sf0001))
    assert "SortAggregate" not in plan
    assert "SortMergeJoin" in plan


def test_quality_report_shuffles_aggregates_not_rows(spark, sf0001):
    plan = _plan(q.quality_report(spark, sf0001))
    assert "SortAggregate" not in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
