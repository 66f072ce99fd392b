"""A 20-row export with hand-derived results covering every strict rule and both stars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlens.operators import cleaning, light_star, quality
from cartlens.plans import reports
from cartlens.schemas import EVENT_COLUMNS
from cartlens.sources import csv_lines

# Made-up export: each row is built to trip one or more rules.
GOLDEN = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-01 00:05:10 UTC,view,1,10,electronics.smartphone,acme,100.00,7,s1
2019-10-01 00:06:00 UTC,cart,1,10,electronics.smartphone,acme,100.00,7,s1
2019-10-01 00:07:00 UTC,purchase,1,10,electronics.smartphone,acme,100.00,7,s1
2019-10-01 00:07:00 UTC,purchase,1,10,electronics.smartphone,acme,100.00,7,s1
2019-10-01 00:07:00 UTC,purchase,1,10,electronics.smartphone,acme,95.00,7,s2
2019-10-05 21:00:00 UTC,view,2,20,appliances.kitchen.washer,,300.00,8,s3
2019-10-06 21:30:00 UTC,purchase,2,20,appliances.kitchen.washer,,250.00,8,s4
2019-10-06 21:45:00 UTC,purchase,3,30,,zeta,20.00,9,s5
2019-10-07 09:00:00 UTC,view,4,40,apparel,zeta,0.00,9,s6
2019-10-07 09:00:00 UTC,view,4,40,apparel,zeta,15.00,9,s6
2019-10-07 09:10:00 UTC,view,4,40,apparel,zeta,50000.00,9,s6
2019-10-07 09:20:00 UTC,view,4,40,apparel,zeta,50000.01,9,s6
2019-10-07 09:30:00 UTC,view,4,40,apparel,zeta,,9,s6
2019-10-07 09:40:00 UTC,view,4,40,apparel,zeta,15.00,9,
2019-10-07 09:50:00 UTC,remove_from_cart,4,40,apparel,zeta,15.00,9,s6
2019-10-07 09:55:00 UTC,,4,40,apparel,zeta,15.00,9,s6
2019-12-31 00:00:00 UTC,view,1,10,electronics.smartphone,acme,90.00,7,s7
2019-12-31 00:00:01 UTC,view,1,10,electronics.smartphone,acme,90.00,7,s7
2019-08-31 23:59:59 UTC,view,1,10,electronics.smartphone,acme,90.00,7,s0
2019-11-02 12:00:00 UTC,purchase,1,10,electronics.smartphone,acme,110.00,8,s8"""


@pytest.fixture(scope="module")
def raw(spark):
    lines = [("golden.csv", i + 1, t) for i, t in enumerate(GOLDEN.split("\n"))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = csv_lines.parse_events(df)
    # Rows are numbered from 1 among the data lines.
    return parsed.select(
        F.col("file_name").alias("source_file"), (F.col("line_no") - 1).alias("line_no"), *EVENT_COLUMNS
    ).cache()


def _flagged_rows(flagged, flag):
    return sorted(r.line_no for r in flagged.filter(F.col(flag)).select("line_no").collect())


def test_each_rule(raw):
    flagged = quality.flag_rows(raw)
    assert _flagged_rows(flagged, "null_critical") == [13, 14, 16]
    assert _flagged_rows(flagged, "invalid_event_type") == [15, 16]
    assert _flagged_rows(flagged, "bad_price") == [9, 12]
    assert _flagged_rows(flagged, "out_of_range_timestamp") == [18, 19]
    # Row 10 is a valid copy of the bad row 9 and still counts as a repeat.
    assert _flagged_rows(flagged, "duplicate") == [4, 5, 10]
    report = quality.quality_report(flagged).first()
    assert (report.total_rows_processed, report.rows_dropped, report.rows_passed, report.pass_rate_pct) == (20, 11, 9, 45.0)
    survivors = sorted(r.line_no for r in quality.clean_strict(flagged).collect())
    assert survivors == [1, 2, 3, 6, 7, 8, 11, 17, 20]


def test_light_and_filled_paths(raw):
    light = cleaning.clean_light(raw)
    assert light.count() == 19 and light.filter("line_no = 13").count() == 0
    assert cleaning.dedup_exact(raw).count() == 19
    counts = {r.event_type: r.total for r in reports.event_type_counts(light).collect()}
    assert counts == {"view": 10, "purchase": 6, "cart": 1, "remove_from_cart": 1, None: 1}
    daily = {r.date: r.daily_revenue for r in reports.daily_revenue(light).collect()}
    assert daily == {dt.date(2019, 10, 1): 295.0, dt.date(2019, 10, 6): 270.0, dt.date(2019, 11, 2): 110.0}


def test_light_star_without_invalid_types(raw):
    rows = cleaning.clean_light(raw.filter(~F.col("line_no").isin(15, 16)))
    cats = light_star.dim_category(rows)
    assert sorted(r.sub_category for r in cats.collect()) == ["", "kitchen", "smartphone"]
    products = light_star.dim_product(rows, cats)
    assert sorted(r.product_id for r in products.collect()) == [1, 2, 4]
    facts = light_star.fact_rows(rows, products)
    kept = {r.line_no for r in facts.collect()}
    assert 8 not in kept and 14 not in kept
