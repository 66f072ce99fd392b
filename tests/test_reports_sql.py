"""Each report's Spark plan against its SQL statement on the same tables."""

from __future__ import annotations

import pytest

from cartlens.plans import queries as q
from cartlens.plans import reports as r
from tests.conftest import assert_same_rows

CASES = [
    (q.row_count, r.ROW_COUNT_SQL),
    (q.avg_price, r.AVG_PRICE_SQL),
    (q.top_brands_by_events, r.TOP_BRANDS_BY_EVENTS_SQL),
    (q.category_value_raw, r.CATEGORY_VALUE_RAW_SQL),
    (q.event_type_counts, r.EVENT_TYPE_COUNTS_SQL),
    (q.event_type_totals, r.EVENT_TYPE_TOTALS_SQL),
    (q.daily_event_totals, r.DAILY_EVENT_TOTALS_SQL),
    (q.earliest_daily_totals, r.EARLIEST_DAILY_TOTALS_SQL),
    (q.top_users, r.TOP_USERS_SQL),
    (q.top_viewed_products, r.TOP_VIEWED_PRODUCTS_SQL),
    (q.top_products_by_revenue, r.TOP_PRODUCTS_BY_REVENUE_SQL),
    (q.top_categories_by_revenue, r.TOP_CATEGORIES_BY_REVENUE_SQL),
    (q.category_revenue_series, r.CATEGORY_REVENUE_SERIES_SQL),
    (q.daily_revenue, r.DAILY_REVENUE_SQL),
    (q.top_brands_by_revenue, r.TOP_BRANDS_BY_REVENUE_SQL),
    (q.conversion_rate, r.CONVERSION_RATE_SQL),
    (q.daily_funnel, r.DAILY_FUNNEL_SQL),
    (q.dedup_exact_events, r.DEDUP_EXACT_EVENTS_SQL),
    (q.top_brands_filled, r.TOP_BRANDS_FILLED_SQL),
    (q.daily_sales, r.DAILY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_tables_answer_sql_through_views(spark, sf001):
    from cartlens.sources.tables import register_tables

    register_tables(spark, sf001)
    got = spark.sql("SELECT event_type, COUNT(*) AS total FROM shop_events GROUP BY event_type").collect()
    want = q.raw_events(spark, sf001).groupBy("event_type").count().collect()
    assert sorted((r[0] or "", r[1]) for r in got) == sorted((r[0] or "", r[1]) for r in want)
