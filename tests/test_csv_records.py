"""Records of CSV files against Python's csv reader. All file contents are made up for the test."""

from __future__ import annotations

import csv
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.sources import csv_records

PARTS = ["a", "b c", ",", ",", '"', '""', '"x"', '"y,\nz"', "\n", "\n", 'q"r']


def as_lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def plain(text):
    """Records with the number of their first line, read character by character; and whether quotes stay open."""
    records, record, line, first, inside, at_start = [], "", 1, 1, False, True
    for i, c in enumerate(text):
        if c == "\n":
            line += 1
            if not inside:
                records.append((first, record))
                record, first, at_start = "", line, True
                continue
        elif c == '"' and (inside or at_start):
            # A quote that meets another one inside quotes stands for itself.
            if inside and text[i + 1 : i + 2] == '"' and not escaped:
                escaped = True
                record += c
                continue
            if not (inside and escaped):
                inside = not inside
        escaped, at_start = False, not inside and c == ","
        record += c
    return records + [(first, record)], inside


@pytest.mark.parametrize("block_lines", [2, 1 << 20])
def test_records_match_reading_by_character(spark, block_lines):
    random = np.random.default_rng(7)
    files = {f"f{i}.csv": "".join(PARTS[k] for k in random.integers(0, len(PARTS), random.integers(1, 40))) for i in range(150)}
    records, unclosed = csv_records.read_records(as_lines(spark, files), block_lines)
    found = {}
    for r in records.collect():
        found.setdefault(r.file_name, []).append((r.line_no, r.line))
    broken = {r.file_name for r in unclosed.collect()}
    assert broken == {name for name, text in files.items() if plain(text)[1]} and 0 < len(broken) < len(files)
    for name in files.keys() - broken:
        assert sorted(found[name]) == plain(files[name])[0]


def test_fields_match_csv_reader(spark):
    random = np.random.default_rng(8)
    values = ["", "a", "b,c", 'say "hi"', "two\nlines", '"', "é ", "1,299.00"]
    rows = [[values[k] for k in random.integers(0, len(values), random.integers(2, 9))] for _ in range(300)]
    texts = []
    for row in rows:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(row)
        texts.append((out.getvalue(),))
    found = spark.createDataFrame(texts, "line string").select(csv_records.split_record(F.col("line")).alias("fields"))
    assert [r.fields for r in found.collect()] == rows
