"""Records of CSV files held as lines: quoted fields may contain line breaks.

Whether a line begins inside quotes depends on all lines before it. Each line with a quote is
therefore read both ways at once, as if it began outside and as if it began inside quotes, and the
answers are chained: first within blocks of lines, then over the blocks of a file, so that a large
file is not one task. Only lines with quotes take part, without their text. The lines of each
record that spans several are then put together; all others are records as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.dense_ids import Scratch, materialise
from cartlens.schemas import EVENT_COLUMNS
from cartlens.sources import csv_lines

#: Lines that are chained in one task.
BLOCK_LINES = 1 << 20

# A field starts quoted or not at all; quotes further on in an unquoted field are plain text.
_INSIDE = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE}"[^,]*+|(?!")[^,]*+)'
_OPEN = rf'(?:{_FIELD},)*+"{_INSIDE}$'
_OPENS = f"^{_OPEN}"
_STAYS_OPEN = rf'^{_INSIDE}(?:$|"[^,]*+,{_OPEN})'


def split_record(record: Column) -> Column:
    """The record's fields as an array of strings, quotes removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf',("{_INSIDE}"[^,]*+|[^,]*+)'), F.lit(1))
    return F.transform(
        fields,
        lambda f: F.when(f.rlike(r'(?s)^".*"$') & (F.length(f) > 1), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def _chained(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Adds what is known of the state before each row from the earlier rows of its group.

    ``rows`` has ``set``, the state after the row (0 or 1) if that does not depend on the state before
    it, and ``flip``, 1 if the row turns the state round. Adds ``earlier_set``, the state that the last
    row with a ``set`` left, brought to the group's start, and ``flips``, the flips before the row.
    """
    here = Window.partitionBy(*group).orderBy(order)
    flips = F.sum("flip").over(here)
    rows = rows.withColumn("flips", flips).withColumn("base", (F.col("set") + F.col("flips")) % 2)
    earlier = F.last("base", ignorenulls=True).over(here.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("earlier_set", earlier).withColumn("flips", F.col("flips") - F.col("flip"))


def _quoted_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Lines with quotes: (file_name, line_no, before, after), 1 standing for inside quotes."""
    opens, stays = (F.col("line").rlike(pattern).cast("int") for pattern in (_OPENS, _STAYS_OPEN))
    quoted = lines.where(F.contains("line", F.lit('"'))).select("file_name", "line_no", opens.alias("opens"), stays.alias("stays"))
    quoted = quoted.select(
        "*",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        F.when(F.col("opens") == F.col("stays"), F.col("opens")).alias("set"),
        (F.col("opens") > F.col("stays")).cast("int").alias("flip"),
    )
    within = _chained(quoted, ["file_name", "block"], "line_no")
    known = F.max(F.when(F.col("base").isNotNull(), F.struct("line_no", "base")))["base"]
    blocks = within.groupBy("file_name", "block").agg(F.sum("flip").alias("flip"), known.alias("base"))
    blocks = blocks.select("file_name", "block", F.col("flip") % 2, ((F.col("base") + F.col("flip")) % 2).alias("set")).toDF("file_name", "block", "flip", "set")
    entries = _chained(blocks, ["file_name"], "block")
    entry = ((F.coalesce("earlier_set", F.lit(0)) + F.col("flips")) % 2).alias("entry")
    placed = within.join(entries.select("file_name", "block", entry), ["file_name", "block"])
    before = (F.coalesce("earlier_set", "entry") + F.col("flips")) % 2
    return placed.select("file_name", "line_no", "block", before.alias("before"), F.when(before == 1, F.col("stays")).otherwise(F.col("opens")).alias("after"))


def _spans(quoted: DataFrame) -> DataFrame:
    """Records of several lines: (file_name, first, last), ``last`` being null if the file ends first."""
    turns = quoted.where("before != after")
    start = F.when(F.col("after") == 1, F.col("line_no"))
    # The start belonging to an end is the last one before it, in its own block or an earlier one.
    starts = turns.groupBy("file_name", "block").agg(F.max(start).alias("start"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entries = starts.select("file_name", "block", F.max("start").over(earlier).alias("entry_start"))
    here = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    ends = turns.withColumn("start", F.max(start).over(here)).join(entries, ["file_name", "block"]).where("after = 0")
    closed = ends.select("file_name", F.coalesce("start", "entry_start").alias("first"), F.col("line_no").alias("last"))
    last = turns.groupBy("file_name").agg(F.max_by("after", "line_no").alias("after"), F.max("line_no").alias("first"))
    return closed.unionByName(last.where("after = 1").select("file_name", "first", F.lit(None).cast("long").alias("last")))


def read_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Records of CSV files, and the files that end inside quotes.

    ``lines`` has ``file_name``, ``line_no`` (from 1, without gaps) and ``line``. A record has the same
    columns, with the number of its first line and line feeds between its lines. What a file holds
    from quotes that never close is left as lines; the second table names such files. Both are
    computed anew wherever they are used, so store the lines first if they are dear.
    """
    spans = _spans(_quoted_lines(lines, block_lines))
    inner = spans.where("last is not null").select("file_name", "first", F.explode(F.sequence("first", "last")).alias("line_no"))
    placed = lines.select("file_name", "line_no", "line").join(inner, ["file_name", "line_no"], "left")
    several = placed.where("first is not null").groupBy("file_name", "first").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    several = several.select("file_name", F.col("first").alias("line_no"), F.array_join(F.col("lines.line"), "\n").alias("line"))
    records = placed.where("first is null").select("file_name", "line_no", "line").unionByName(several)
    return records, spans.where("last is null").select("file_name")


def read_events(lines: DataFrame, scratch: Scratch | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed event rows of CSV files held as lines, and what became of each file.

    Columns bind by header name and are typed as ``csv_lines`` does. A record with more fields than the
    header is skipped, one with fewer is padded with NULLs, a blank one ignored. The files' table has
    ``file_name``, ``rows_read``, ``rows_skipped``, ``status`` (loaded or rejected) and
    ``error_message``; a file without a required column, without any row, or that ends inside quotes is
    rejected and gives no rows. Events have ``file_name`` and ``line_no``, their record's first line.
    """
    records, unclosed = read_records(lines)
    records = records.select("file_name", "line_no", "line")
    # One row per file, stored so that its size is known when the records meet it.
    headers = materialise(records.where("line_no = 1").select("file_name", split_record(F.col("line")).alias("header")), "csv-headers", scratch)
    fields = records.where((F.col("line_no") > 1) & ~csv_lines.is_blank(F.col("line"))).select("file_name", "line_no", split_record(F.col("line")).alias("fields"))
    typed = fields.join(headers, "file_name").select(
        "file_name", "line_no", (F.size("fields") > F.size("header")).alias("skipped"), *[csv_lines.typed(c).alias(c) for c in EVENT_COLUMNS]
    )
    typed = materialise(typed, "csv-rows", scratch)
    counts = typed.groupBy("file_name").agg(F.count_if(~F.col("skipped")).alias("rows_read"), F.count_if("skipped").alias("rows_skipped"))
    missing = F.filter(F.array(*map(F.lit, EVENT_COLUMNS)), lambda c: ~F.array_contains("header", c))
    zero = F.lit(0).cast("long")
    checked = headers.join(counts, "file_name", "left").join(unclosed.withColumn("unclosed", F.lit(True)), "file_name", "left")
    error = (
        F.when(F.size(missing) > 0, F.concat(F.lit("missing required column(s): "), F.array_join(missing, ", ")))
        .when(F.col("unclosed"), F.lit("ends inside quotes"))
        .when(F.coalesce("rows_read", zero) == 0, F.lit("no data rows"))
    )
    files = checked.select(
        "file_name",
        F.when(error.isNull(), F.col("rows_read")).otherwise(zero).alias("rows_read"),
        F.coalesce("rows_skipped", zero).alias("rows_skipped"),
        F.when(error.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        error.alias("error_message"),
    )
    files = materialise(files, "csv-files", scratch)
    loaded = files.where("status = 'loaded'").select("file_name")
    return typed.where(~F.col("skipped")).join(loaded, "file_name", "left_semi").drop("skipped"), files
