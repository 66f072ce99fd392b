"""Reading CSV files from storage: line numbering across splits and typed reading."""

from __future__ import annotations

import os
import tempfile

from cartlens.schemas import EVENT_COLUMNS
from cartlens.sources import csv_files, csv_lines


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_read_lines_numbers_lines_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(EVENT_COLUMNS)
    # Made-up events, enough lines to span several file splits.
    rows = [f"2019-10-01 00:00:{i % 60:02d} UTC,view,{i},7,a.b,z,{i}.25,{i % 9},s{i}" for i in range(3000)]
    a = _write(folder, "a.csv", [header] + rows)
    b = _write(folder, "b.csv", ["user_id,user_session,event_time,event_type,product_id,category_id,category_code,brand,price",
                                 "5,s,2019-10-02 10:00:00,cart,1,2,,,\"1,299.00\""])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = csv_files.read_lines(spark, [a, b])
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted([("a.csv", i + 1, t) for i, t in enumerate([header] + rows)] + [
        ("b.csv", 1, "user_id,user_session,event_time,event_type,product_id,category_id,category_code,brand,price"),
        ("b.csv", 2, "5,s,2019-10-02 10:00:00,cart,1,2,,,\"1,299.00\""),
    ])
    assert got == want
    events, report = csv_files.read_event_csv(spark, [a, b], os.path.join(folder, "numbered"))
    assert events.count() == 3001
    b_row = events.filter("file_name = 'b.csv'").first()
    assert b_row.user_id == 5 and b_row.event_type == "cart" and b_row.price is None
    assert {r.file_name: r.rows_read for r in report.collect()} == {"a.csv": 3000, "b.csv": 1}


def test_inferred_scan_aligns_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    a = _write(folder, "a.csv", ["category_code,price", "x.y,1.50", "x.y,2.25", ",4"])
    b = _write(folder, "b.csv", ["price,category_code,extra", "abc,x.y,1", "10,z,2"])
    got = {r.category_code: r.total_price for r in csv_files.category_value(csv_files.inferred_scan(spark, [a, b])).collect()}
    assert got == {"x.y": 3.75, None: 4.0, "z": 10.0}


def test_types_are_guessed_once_per_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    paths = [_write(folder, f"n {i}.csv", [("category_code,price", "price,category_code")[i % 2], ("x,1.5", "2,x")[i % 2]]) for i in range(30)]
    context = spark.sparkContext
    context.setJobGroup("guessing", "count the jobs of an inferred scan")
    scan = csv_files.inferred_scan(spark, paths)
    jobs = len(context.statusTracker().getJobIdsForGroup("guessing"))
    context.setJobGroup("other", "")
    assert jobs < 12
    assert csv_files.category_value(scan).first().total_price == 15 * 1.5 + 15 * 2


def test_no_files_is_a_clear_error(spark):
    import pytest

    with pytest.raises(csv_lines.NoEventFiles):
        csv_files.inferred_scan(spark, [])


def test_csv_files_load_end_to_end(spark):
    from cartlens.plans import loader
    from cartlens.sources.warehouse import Warehouse

    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(EVENT_COLUMNS)
    # Made-up export files: one with a brand over two lines and a long record, one repeating a line,
    # one without a price column, one that ends inside quotes, one without rows.
    _write(folder, "2019-Oct.csv", [header, "2019-10-01 10:00:00 UTC,view,1,10,a.b,\"z",
                                    "und, \"\"y\"\"\",5.00,7,s1",
                                    "2019-10-01 10:05:00 UTC,purchase,1,10,a.b,z,5.00,7,s1",
                                    "2019-10-01 10:06:00 UTC,purchase,1,10,a.b,z,5.00,7,s1,more"])
    _write(folder, "2019-Nov.csv", [header, "2019-11-01 10:00:00 UTC,view,2,10,a.b,z,8.00,7,s2",
                                    "2019-11-01 10:00:00 UTC,view,2,10,a.b,z,9.00,7,s2"])
    _write(folder, "2019-Dec.csv", ["event_time,event_type,product_id", "2019-12-01 10:00:00,view,3"])
    _write(folder, "open.csv", [header, "2019-11-01 10:00:00 UTC,view,2,10,a.b,\"z,8.00,7,s2", "x"])
    _write(folder, "empty.csv", [header])
    paths = csv_files.csv_paths(spark, folder)
    assert [p.rsplit("/", 1)[1] for p in paths] == ["2019-Dec.csv", "2019-Nov.csv", "2019-Oct.csv", "empty.csv", "open.csv"]
    star = loader.StarWarehouse(Warehouse(spark, tempfile.mkdtemp(prefix="star-")))
    lines = csv_files.read_lines(spark, paths, os.path.join(folder, "lines"))
    loaded = {r.source_file: r for r in loader.load_csv_files(star, lines).collect()}
    measures = ("outcome", "rows_loaded", "total_rows_processed", "rows_dropped", "rows_passed", "pass_rate_pct", "duplicate_events")
    assert {f: tuple(r[c] for c in measures) for f, r in loaded.items()} == {
        "2019-Oct.csv": ("success", 2, 2, 0, 2, 100.0, 0),
        "2019-Nov.csv": ("success", 1, 2, 1, 1, 50.0, 1),
        **{f: ("failed", 0, 0, 0, 0, 0.0, 0) for f in ("2019-Dec.csv", "open.csv", "empty.csv")},
    }
    assert "price" in loaded["2019-Dec.csv"].error and "quotes" in loaded["open.csv"].error and "no data" in loaded["empty.csv"].error
    assert star.visible("fact_events").count() == 3
    events, _ = csv_files.read_event_csv(spark, paths, os.path.join(folder, "again"))
    assert {r.line_no: r.brand for r in events.where("file_name = '2019-Oct.csv'").collect()} == {2: 'z\nund, "y"', 4: "z"}
    again = {r.source_file: (r.outcome, r.rows_loaded, r.rows_passed) for r in loader.load_csv_files(star, lines).collect()}
    assert again["2019-Oct.csv"] == ("skipped", None, None) and again["open.csv"] == ("failed", 0, 0)
    import pytest

    with pytest.raises(csv_lines.NoEventFiles):
        csv_files.csv_paths(spark, tempfile.mkdtemp(prefix="empty-"))
