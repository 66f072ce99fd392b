"""Source order as one sortable long: (file ordinal << 40) | line number.

"First in source order" questions then become ``min`` over a long, which Spark aggregates
with a hash table and generated code, instead of ``min`` over a (file, line) struct, which
needs a sort of every row. File ordinals come from a table with one row per file; that table
is broadcast only when its row count is within a checked bound, else joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_BITS = 40  # room for files of up to 2**40 - 1 lines
MAX_FILES = 1 << 22  # ordinals must stay below 2**(63 - LINE_BITS)
BROADCAST_FILES = 200_000  # file tables up to this many rows (a few MB) are broadcast


class PositionOverflow(ValueError):
    """A line number or the number of files does not fit the position encoding."""


def file_ordinals(events: DataFrame) -> DataFrame:
    """One row per file: its name, its 1-based ordinal in name order, its largest line number.

    The ordinal window runs over the file table (one row per file), not over event rows.
    """
    files = events.groupBy("source_file").agg(F.max("line_no").alias("_max_line"))
    return files.select(
        "source_file", F.row_number().over(Window.orderBy("source_file")).cast("long").alias("_file_ord"), "_max_line"
    )


def with_position(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``events`` with ``_pos``, and the file table used to decode positions."""
    ords = file_ordinals(events)
    n_files, max_line = ords.agg(F.count(F.lit(1)), F.max("_max_line")).first()
    if n_files >= MAX_FILES or (max_line or 0) >= (1 << LINE_BITS):
        raise PositionOverflow(f"{n_files} files, largest line number {max_line}")
    side = ords.select("source_file", "_file_ord")
    side = F.broadcast(side) if n_files <= BROADCAST_FILES else side
    pos = F.shiftleft(F.col("_file_ord"), LINE_BITS).bitwiseOR(F.col("line_no"))
    return events.join(side, "source_file").withColumn("_pos", pos).drop("_file_ord"), side


def decode(position_col: str, files: DataFrame, file_alias: str, line_alias: str, df: DataFrame) -> DataFrame:
    """Adds the file name and line number encoded in ``position_col``."""
    ords = files.select(F.col("source_file").alias(file_alias), F.col("_file_ord").alias("_dec_ord"))
    out = df.withColumn("_dec_ord", F.shiftright(F.col(position_col), LINE_BITS)).withColumn(
        line_alias, F.col(position_col).bitwiseAND(F.lit((1 << LINE_BITS) - 1))
    )
    return out.join(ords, "_dec_ord").drop("_dec_ord")
