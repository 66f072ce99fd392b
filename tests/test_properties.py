"""Strict flags and dense ids against brute-force Python on generated rows, hot keys included."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.operators import quality, strict_star
from cartlens.operators.dense_ids import with_dense_ids
from cartlens.schemas import EVENT_SCHEMA, POSITIONED_EVENT_SCHEMA

START, END = dt.datetime(2019, 9, 1), dt.datetime(2019, 12, 31)

# Made-up rows from small domains so that keys repeat and NULLs are frequent.
row = st.tuples(
    st.sampled_from(["a.csv", "b.csv", "c.csv"]),
    st.one_of(st.none(), st.sampled_from([START, END, dt.datetime(2019, 8, 31, 23, 59, 59), dt.datetime(2019, 10, 1, 12)])),
    st.one_of(st.none(), st.sampled_from(["view", "cart", "purchase", "View", "purchase ", "remove_from_cart"])),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.01, 10.0, 50000.0, 50000.01, float("nan")])),
    st.one_of(st.none(), st.integers(1, 2)),
    st.one_of(st.none(), st.sampled_from(["", "s1"])),
)


def _frame(spark, rows):
    counters: dict[str, int] = {}
    out = []
    for f, t, et, p, price, u, s in rows:
        counters[f] = counters.get(f, 0) + 1
        out.append((f, counters[f], t, et, p, 9, None, None, price, u, s))
    return spark.createDataFrame(out, POSITIONED_EVENT_SCHEMA), out


def _brute(out):
    seen = set()
    flags = {}
    for r in sorted(out, key=lambda r: (r[0], r[1])):
        f, n, t, et, p, _, _, _, price, u, s = r
        price = None if price is not None and price != price else price
        key = (u, p, t, et)
        flags[(f, n)] = (
            any(v is None for v in (t, et, p, u, s, price)),
            et not in ("view", "cart", "purchase"),
            price is not None and (price <= 0 or price > 50000),
            t is not None and (t < START or t > END),
            key in seen,
        )
        seen.add(key)
    return flags


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=40))
def test_flags_match_brute_force(spark, rows):
    df, out = _frame(spark, rows)
    got = {
        (r.source_file, r.line_no): (r.null_critical, r.invalid_event_type, r.bad_price, r.out_of_range_timestamp, r.duplicate)
        for r in quality.flag_table(quality.flag_rows(quality_input(df))).collect()
    }
    assert got == _brute(out)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=40))
def test_report_from_key_counts_equals_report_from_flags(spark, rows):
    df = quality_input(_frame(spark, rows)[0])
    want = quality.quality_report(quality.flag_rows(df)).collect()
    got = quality.quality_report_from_keys(df).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    by_file = quality.quality_report_by(quality.flag_rows(df, scope=["source_file"]), "source_file")
    got_by_file = quality.quality_report_from_keys(df, group=["source_file"])
    assert sorted(tuple(r) for r in got_by_file.collect()) == sorted(tuple(r) for r in by_file.collect())


def quality_input(df):
    from cartlens.sources.tables import normalise_events

    return normalise_events(df)


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up feed: one event key repeated across a third of all rows, spread over files.
    n = 6000
    rows = spark.range(n).select(
        F.concat(F.lit("f"), (F.col("id") % 4).cast("string"), F.lit(".csv")).alias("source_file"),
        (F.col("id") + 1).alias("line_no"),
        F.lit(dt.datetime(2019, 10, 1)).cast("timestamp_ntz").alias("event_time"),
        F.lit("view").alias("event_type"),
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id") + 1000).cast("long").alias("product_id"),
        F.lit(1).cast("long").alias("category_id"),
        F.lit(None).cast("string").alias("category_code"),
        F.lit(None).cast("string").alias("brand"),
        F.lit(5.0).alias("price"),
        F.lit(7).cast("long").alias("user_id"),
        F.lit("s").alias("user_session"),
    ).repartition(7)
    report = quality.quality_report(quality.flag_rows(rows)).first()
    hot = n // 3
    assert report.duplicate_events == hot - 1
    dup = quality.duplicate_rows(rows)
    firsts = {(r.first_file, r.first_line_no) for r in dup.collect()}
    assert firsts == {("f0.csv", 1)}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 300), st.integers(1, 9))
def test_dense_ids_any_size_any_ranges(spark, n, ranges):
    df = spark.range(n).select(
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("source_file"), (F.col("id") * 7 % 101).alias("line_no")
    )
    ids = with_dense_ids(df, ["source_file", "line_no"], "event_id", 5, ranges).collect()
    want = sorted((r.source_file, r.line_no) for r in df.collect())
    got = sorted(ids, key=lambda r: r.event_id)
    assert [r.event_id for r in got] == list(range(5, 5 + n))
    assert [(r.source_file, r.line_no) for r in got] == want


def test_facts_numbered_by_place_follow_the_source_order(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_BITS", 3)
    rows = [(f, n, "view", n % 7 if n % 5 else None) for f in ("b", "a") for n in range(1, 41)]
    events = spark.createDataFrame(rows, "source_file string, line_no long, event_type string, user_id long")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in EVENT_SCHEMA if f.name not in events.columns}
    columns |= {"event_time": F.expr("timestamp_ntz '2019-10-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, line_no div 2)")}
    columns |= {"product_id": F.lit(1).cast("long"), "price": F.lit(2.0), "user_session": F.concat("source_file", "line_no")}
    flagged = quality.flag_rows(events.withColumns(columns), scope=["source_file"], places=True).localCheckpoint()
    clean = quality.clean_strict(flagged)
    order = [(r.source_file, r.line_no) for r in clean.orderBy("source_file", "line_no").collect()]
    assert 60 < len(order) < 80
    ids = {r.user_session: r.event_id for r in strict_star.facts_by_place(clean).collect()}
    assert ids == {f"{f}{n}": i for i, (f, n) in enumerate(order, 1)}
    within = {r.user_session: r.event_id for r in strict_star.facts_by_place(clean, ["source_file"]).collect()}
    assert within == {f"{f}{n}": 1 + sum(x == (f, m) for x in order for m in range(n)) for f, n in order}
