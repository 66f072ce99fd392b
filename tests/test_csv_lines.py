"""CSV-by-lines parsing against Python's csv module, line by line."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pytest

from cartlens.plans import queries as q
from cartlens.schemas import EVENT_COLUMNS
from cartlens.sources import csv_lines
from tests.conftest import data_dir, normalised_rows

NULLS = {"", "NA", "N/A", "null", "NaN"}


def _files(spark, folder):
    rows = q._lines(spark, folder).collect()
    files = defaultdict(list)
    for r in rows:
        files[r.file_name].append((r.line_no, r.line))
    return {f: sorted(v) for f, v in files.items()}


def _typed(name, v):
    if v is None or v in NULLS:
        return None
    if name == "event_time":
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})( UTC)?", v)
        if not m:
            return None
        try:
            return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if name in ("product_id", "category_id", "user_id"):
        return int(v) if re.fullmatch(r"[+-]?\d+", v) else None
    if name == "price":
        return float(v) if re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", v) else None
    return v


def _expected(files):
    header_rows, typed, malformed = [], [], []
    for name, lines in files.items():
        header = next(csv.reader([lines[0][1]]))
        data = [(n, next(csv.reader([t]))) for n, t in lines[1:] if t.strip() != ""]
        missing = [c for c in EVENT_COLUMNS if c not in header]
        extra = [c for c in header if c not in EVENT_COLUMNS]
        usable = not missing and len(data) > 0
        header_rows.append((name, missing, extra, len(data), usable))
        for n, fields in data:
            if len(fields) != len(header):
                malformed.append((name, n, len(fields), len(header), "skipped" if len(fields) > len(header) else "padded"))
            if usable and len(fields) <= len(header):
                rec = dict(zip(header, fields))
                typed.append((name, n, *[_typed(c, rec.get(c)) for c in EVENT_COLUMNS]))
    return header_rows, typed, malformed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsing_matches_python_csv(spark, scale):
    folder = data_dir(scale)
    headers, typed, malformed = _expected(_files(spark, folder))
    got = q.csv_header_check(spark, folder).collect()
    assert normalised_rows([tuple(r) for r in got]) == normalised_rows(headers)
    got = q.malformed_csv_lines(spark, folder).collect()
    assert normalised_rows([tuple(r) for r in got]) == normalised_rows(malformed)
    got = q.ingest_csv_files(spark, folder).collect()
    assert normalised_rows([tuple(r) for r in got]) == normalised_rows(typed)


def test_odd_fields_made_up_for_the_test(spark):
    # Made-up lines: a quoted comma, a doubled quote, NULL tokens, a padded price, a bad date.
    lines = [
        ("f.csv", 1, ",".join(EVENT_COLUMNS)),
        ("f.csv", 2, '2019-10-01 00:00:01 UTC,view,1,2,"a,b","x ""y""", 12.50 ,3,s'),
        ("f.csv", 3, "2019-13-01 00:00:00,NA,N/A,,null,NaN,abc,4,t"),
        ("f.csv", 4, "   "),
        ("f.csv", 5, "2019-10-01 00:00:01,view,1"),
        ("f.csv", 6, "2019-10-01 00:00:01,view,1,2,c,b,1,3,s,extra"),
        ("g.csv", 1, "event_time,event_type"),
        ("g.csv", 2, "2019-10-01 00:00:01,view"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in csv_lines.parse_events(df).collect()}
    assert sorted(rows) == [2, 3, 5]
    assert rows[2].category_code == "a,b" and rows[2].brand == 'x "y"' and rows[2].price == 12.5
    assert rows[2].event_time == dt.datetime(2019, 10, 1, 0, 0, 1)
    assert all(getattr(rows[3], c) is None for c in EVENT_COLUMNS if c not in ("user_id", "user_session"))
    assert rows[5].category_id is None and rows[5].product_id == 1
    report = {r.file_name: r for r in csv_lines.ingest_report(df).collect()}
    assert report["g.csv"].status == "rejected" and "price" in report["g.csv"].error_message
    with pytest.raises(csv_lines.NoEventFiles):
        csv_lines.require_files(df.limit(0))
