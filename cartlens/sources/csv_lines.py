"""Raw CSV event files held as lines (file name, line number, text): parsing by header.

A file's line 1 is its header; columns bind by name, so reordered columns and extra columns
load correctly. Fields split at commas outside RFC 4180 quotes, and quoted fields lose their
quotes, a doubled quote standing for one. Everything is a built-in column expression applied
line by line; the only join is each line to its file's header, a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.schemas import EVENT_COLUMNS

# Field text read as missing, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "null", "NaN")

# A comma is a separator when an even number of quotes follows it on the line.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"(.*)"$'
_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})( UTC)?$"
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes removed."""
    raw = F.split(line, _SEPARATOR, -1)
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(_QUOTED), F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names."""
    return lines.filter(F.col("line_no") == 1).select("file_name", split_fields(F.col("line")).alias("header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their fields and field count."""
    rows = lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line")))
    fields = split_fields(F.col("line"))
    return rows.select("file_name", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields"))


def header_check(lines: DataFrame, required: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Per file: required names missing from the header, extra header names, data lines, usable."""
    req = F.array(*[F.lit(c) for c in required])
    counts = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    checked = headers(lines).join(counts, "file_name", "left").select(
        "file_name",
        F.filter(req, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(req, c)).alias("extra_columns"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
    )
    return checked.withColumn("usable", (F.size("missing_columns") == 0) & (F.col("data_lines") > 0))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's: longer ones are skipped,
    shorter ones padded with NULLs."""
    joined = data_lines(lines).join(headers(lines), "file_name")
    expected = F.size("header")
    bad = joined.filter(F.col("n_fields") != expected)
    return bad.select(
        "file_name",
        "line_no",
        F.col("n_fields").cast("int").alias("fields"),
        expected.cast("int").alias("expected"),
        F.when(F.col("n_fields") > expected, F.lit("skipped")).otherwise(F.lit("padded")).alias("action"),
    )


def _value(name: str) -> Column:
    """The named field's text, NULL when the column is absent, the field missing, or a NULL token."""
    v = F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)
    return F.when(~(v.isin("", *NULL_TOKENS)), v)


def typed(name: str) -> Column:
    """The named event column of a row with ``fields`` and ``header``; NULL when unreadable."""
    v = _value(name)
    if name == "event_time":
        text = F.regexp_extract(v, _TIME, 1)
        return F.when(text != "", text.try_cast("timestamp_ntz"))
    if name in ("product_id", "category_id", "user_id"):
        return F.when(v.rlike(_INTEGER), v.try_cast("long"))
    if name == "price":
        return F.when(v.rlike(_DECIMAL), F.trim(v).try_cast("double"))
    return v


def parse_events(lines: DataFrame, required: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Typed event rows from usable files: one per data line not longer than its header."""
    usable = header_check(lines, required).filter("usable").select("file_name")
    hdr = headers(lines).join(usable, "file_name", "left_semi")
    joined = data_lines(lines).join(hdr, "file_name").filter(F.col("n_fields") <= F.size("header"))
    return joined.select(
        "file_name", "line_no", *[typed(c).alias(c) for c in EVENT_COLUMNS]
    )


def ingest_report(lines: DataFrame, required: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Per file: rows read (kept data lines) and, for a rejected file, the reason."""
    checked = header_check(lines, required)
    kept = (
        data_lines(lines).join(headers(lines), "file_name").filter(F.col("n_fields") <= F.size("header"))
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_kept"))
    )
    reason = (
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing required column(s): "), F.array_join("missing_columns", ", ")))
        .when(F.col("data_lines") == 0, F.lit("no data rows"))
    )
    return checked.join(kept, "file_name", "left").select(
        "file_name",
        F.when(F.col("usable"), F.coalesce("lines_kept", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_read"),
        F.when(F.col("usable"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("error_message"),
    )


class NoEventFiles(FileNotFoundError):
    """There is no event file to read."""


def require_files(lines: DataFrame) -> None:
    if lines.select("file_name").limit(1).count() == 0:
        raise NoEventFiles("no event files found to ingest")
