"""The incremental loader: skips, forced reloads, failures, new files; run-log jobs vs SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cartlens.plans import loader
from cartlens.plans import queries as q
from cartlens.plans import runlog_sql as RS
from cartlens.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (q.files_to_load, RS.FILES_TO_LOAD_SQL),
    (q.latest_run_per_file, RS.LATEST_RUN_PER_FILE_SQL),
    (q.merge_new_categories, RS.MERGE_NEW_CATEGORIES_SQL),
    (q.merge_new_products, RS.MERGE_NEW_PRODUCTS_SQL),
    (q.load_throughput, RS.LOAD_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.fixture()
def star(spark):
    return loader.StarWarehouse(Warehouse(spark, tempfile.mkdtemp(prefix="star-")))


def _events(spark, folder, *files):
    ev = q.raw_events(spark, folder)
    return ev.filter(F.col("source_file").isin(*files)) if files else ev


def test_skip_force_and_dense_ids(spark, sf0001, star):
    files = sorted(r[0] for r in q.raw_events(spark, sf0001).select("source_file").distinct().collect())
    first = loader.load_files(star, _events(spark, sf0001, files[0]))
    row = first.first()
    assert row.outcome == "success" and row.total_rows_processed == row.rows_dropped + row.rows_loaded and row.rows_loaded == row.rows_passed
    facts = star.visible("fact_events")
    n = facts.count()
    assert facts.agg(F.min("event_id"), F.max("event_id")).first() == (1, n)

    # Rerun: skipped, no new log record.
    records = star.log_records().count()
    again = loader.load_files(star, _events(spark, sf0001, files[0])).first()
    assert again.outcome == "skipped" and again.rows_loaded is None
    assert star.log_records().count() == records

    # Second file: ids continue; stored dimension rows never change.
    cats_before = {tuple(r) for r in star.visible("dim_category").collect()}
    loader.load_files(star, _events(spark, sf0001, files[0], files[1]))
    facts = star.visible("fact_events")
    total = facts.count()
    assert facts.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id")).first() == (1, total, total)
    assert cats_before <= {tuple(r) for r in star.visible("dim_category").collect()}
    assert star.visible("dim_product").groupBy("product_id").count().filter("count > 1").count() == 0

    # Forced reload replaces that file's facts; the log holds two successes for it.
    loader.load_files(star, _events(spark, sf0001, files[0]), force=True)
    assert star.visible("fact_events").count() == total
    runs = star.runs().filter((F.col("source_file") == files[0]) & (F.col("status") == "success"))
    assert runs.count() == 2


def test_failure_leaves_nothing_visible_and_retry_succeeds(spark, sf0001, star, monkeypatch):
    files = sorted(r[0] for r in q.raw_events(spark, sf0001).select("source_file").distinct().collect())
    real = loader.StarWarehouse.write_runs

    def failing(self, df, table):
        real(self, df, table)
        if table == "dim_date":
            raise OSError("storage went away")  # made up for the test

    monkeypatch.setattr(loader.StarWarehouse, "write_runs", failing)
    out = loader.load_files(star, _events(spark, sf0001, files[0])).first()
    assert (out.outcome, out.total_rows_processed, out.rows_loaded) == ("failed", 0, 0)
    assert star.visible("dim_category").count() == 0
    assert star.visible("fact_events").count() == 0
    failed = star.runs().filter(F.col("status") == "failed").first()
    assert "storage went away" in failed.error_message and failed.rows_loaded == 0

    monkeypatch.setattr(loader.StarWarehouse, "write_runs", real)
    retry = loader.load_files(star, _events(spark, sf0001, files[0])).first()
    assert retry.outcome == "success"
    assert star.visible("fact_events").count() == retry.rows_loaded


def test_load_refused_when_product_unknown(spark, sf0001, star):
    files = sorted(r[0] for r in q.raw_events(spark, sf0001).select("source_file").distinct().collect())
    ev = _events(spark, sf0001, files[0])
    # A product whose only row has no category becomes an orphan; its facts have no product.
    orphan = ev.filter(F.col("event_type") == "view").limit(1).withColumns(
        {"product_id": F.lit(999999999999).cast("long"), "category_id": F.lit(None).cast("long"), "line_no": F.lit(10**9).cast("long")}
    )
    out = loader.load_files(star, ev.unionByName(orphan)).first()
    assert out.outcome == "failed"
    err = star.runs().filter(F.col("status") == "failed").first().error_message
    assert "999999999999" in err


def test_load_event_files_job_skips_loaded(spark, sf001):
    done = {r.source_file for r in q.latest_run_per_file(spark, sf001).collect() if r.successes}
    files = {r.source_file for r in q.source_file_stats(spark, sf001).collect()}
    assert {r.source_file for r in q.load_event_files(spark, sf001).collect() if r.outcome == "skipped"} == files & done
    forced = q.load_event_files(spark, sf001, force=True).collect()
    assert {r.source_file for r in forced} == files and not any(r.outcome == "skipped" for r in forced)
    for r in forced:
        assert r.rows_extracted == r.rows_dropped + r.rows_loaded


def _event(f, n, product, category, price, user=1):
    # Made-up event rows for the dependency scenarios.
    import datetime as dt

    return (f, n, dt.datetime(2019, 10, 2, 10, n % 60), "view", product, category, "a.b", "z", price, user, "s")


def test_files_depend_on_products_of_earlier_successful_files(spark, star):
    from cartlens.schemas import POSITIONED_EVENT_SCHEMA

    rows = [
        # a.csv brings product 1 with a known category.
        _event("a.csv", 1, 1, 10, 5.0),
        # b.csv only sees product 1 with no category (an orphan there) but a.csv inserts it.
        _event("b.csv", 1, 1, None, 9.0),
        # c.csv has an orphan product 2 that nobody provides: refused.
        _event("c.csv", 1, 2, None, 3.0),
        # d.csv needs product 2 as well, which only the refused c.csv would have known: refused.
        _event("d.csv", 1, 2, None, 4.0),
        _event("d.csv", 2, 3, 30, 4.0),
    ]
    events = spark.createDataFrame(rows, POSITIONED_EVENT_SCHEMA)
    out = {r.source_file: r for r in loader.load_files(star, events).collect()}
    assert {f: r.outcome for f, r in out.items()} == {"a.csv": "success", "b.csv": "success", "c.csv": "failed", "d.csv": "failed"}
    assert out["d.csv"].rows_loaded == 0 and out["b.csv"].rows_loaded == 1
    assert sorted(r.product_id for r in star.visible("dim_product").collect()) == [1]
    facts = star.visible("fact_events").orderBy("event_id").collect()
    assert [(r.source_file, r.event_id) for r in facts] == [("a.csv", 1), ("b.csv", 2)]
    # Once a stored product exists, the refused file loads on the next run.
    fix = spark.createDataFrame([_event("e.csv", 1, 2, 10, 1.0)], POSITIONED_EVENT_SCHEMA)
    loader.load_files(star, fix)
    again = {r.source_file: r.outcome for r in loader.load_files(star, events).collect()}
    assert again == {"a.csv": "skipped", "b.csv": "skipped", "c.csv": "success", "d.csv": "success"}
    ids = sorted(r.event_id for r in star.visible("fact_events").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_ids_stay_dense_when_a_reloaded_file_has_changed(spark, star):
    from cartlens.schemas import POSITIONED_EVENT_SCHEMA

    def load(counts, force=False):
        rows = [_event(f, n, 1, 10, 5.0) for f, count in counts.items() for n in range(1, count + 1)]
        loader.load_files(star, spark.createDataFrame(rows, POSITIONED_EVENT_SCHEMA), force)
        return [(r.event_id, r.source_file) for r in star.visible("fact_events").orderBy("event_id").collect()]

    assert load({"a.csv": 3, "b.csv": 2}) == [(1, "a.csv"), (2, "a.csv"), (3, "a.csv"), (4, "b.csv"), (5, "b.csv")]
    load({"c.csv": 1})
    assert load({"a.csv": 1}, force=True) == [(1, "a.csv"), (2, "b.csv"), (3, "b.csv"), (4, "c.csv")]
    assert [f for _, f in load({"b.csv": 4}, force=True)] == ["a.csv"] + ["b.csv"] * 4 + ["c.csv"]


def test_a_key_stored_meanwhile_fails_the_load(spark, star, monkeypatch):
    from cartlens.schemas import POSITIONED_EVENT_SCHEMA

    real = loader.StarWarehouse.write_runs

    def overtaken(self, df, table):
        real(self, df, table)
        if table == "fact_events":  # made up: another load stores the same category before this one commits
            other = spark.createDataFrame([(10, "a.b", "a", "b")], "category_id long, category_code string, main_category string, sub_category string")
            self.wh.write(other.withColumn("run_id", F.lit(loader.SEED_RUN)), "dim_category", "append", ["run_id"])

    monkeypatch.setattr(loader.StarWarehouse, "write_runs", overtaken)
    out = loader.load_files(star, spark.createDataFrame([_event("a.csv", 1, 1, 10, 5.0)], POSITIONED_EVENT_SCHEMA)).first()
    assert out.outcome == "failed" and "category_id 10" in out.error
    assert star.visible("dim_category").count() == 1 and star.visible("fact_events").count() == 0


def test_providers_match_plain_search(spark):
    import numpy as np

    from cartlens.operators.dense_ids import Scratch

    random = np.random.default_rng(9)
    for _ in range(3):
        files = [f"f{i:02d}" for i in range(25)]
        offers = {f: set(random.integers(0, 12, 2).tolist()) for f in files}
        needs = {f: set(random.integers(0, 12, random.integers(0, 3)).tolist()) - offers[f] for f in files}
        known, good = set(), []
        for f in files:
            if needs[f] <= known:
                good.append(f)
                known |= offers[f]
        pairs = lambda of, name: spark.createDataFrame([(f, p) for f in files for p in of[f]], f"{name} string, product_id long")
        with Scratch(spark) as scratch:
            found = loader._successful_files(
                pairs(needs, "source_file"), pairs(offers, "provider"), spark.createDataFrame([(f,) for f in files], "source_file string"), scratch
            )
            assert sorted(r.source_file for r in found.collect()) == good
