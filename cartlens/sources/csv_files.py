"""Raw CSV event files read from storage.

``read_lines`` turns files into the (file_name, line_no, line) form that ``csv_lines`` and
``csv_records`` parse by header name. Line numbers come without a per-file window: each line's position is
(file split start, position within the split), the lines get dense ids in that order, and a
file's line number is its id minus the file's first id plus one.

``inferred_scan`` reads each file with column types guessed from its contents, as an ad-hoc
query over files in place would.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.dense_ids import Scratch, with_dense_ids
from cartlens.sources import csv_lines, csv_records


def read_lines(spark: SparkSession, paths: str | Sequence[str], location: str | None = None) -> DataFrame:
    """Every physical line of the CSV files with its file's base name and 1-based line number.

    With ``location`` (a folder the caller owns), the numbered lines are written there and
    read back, and the intermediate copy used for numbering is removed. Without it, that
    copy stays in the checkpoint folder, since the returned lines are read from it lazily.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )

    def numbered(scratch: Scratch | None) -> DataFrame:
        ids = with_dense_ids(text, ["file_name", "_block", "_pos"], "_id", 1, scratch=scratch)
        firsts = ids.groupBy("file_name").agg(F.min("_id").alias("_first"))
        return ids.join(firsts, "file_name").select(
            "file_name", (F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
        )

    if location is None:
        return numbered(None)
    with Scratch(spark) as scratch:
        numbered(scratch).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def read_event_csv(
    spark: SparkSession, paths: str | Sequence[str], location: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed event rows of the files, and the per-file report (rows read, rejection reason).

    Quoted fields may hold line breaks. ``location`` is passed to ``read_lines``.
    """
    lines = read_lines(spark, paths, location)
    csv_lines.require_files(lines)
    return csv_records.read_events(lines)


def csv_paths(spark: SparkSession, folder: str) -> list[str]:
    """The ``*.csv`` files directly in ``folder``, in name order; a clear error when none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    found = pattern.getFileSystem(conf).globStatus(pattern)
    paths = sorted(str(s.getPath().toString()) for s in (found or []) if s.isFile())
    if not paths:
        raise csv_lines.NoEventFiles(f"no CSV files in {folder}")
    return paths


def read_event_csv_folder(spark: SparkSession, folder: str, location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``read_event_csv`` over every CSV file of a folder."""
    return read_event_csv(spark, csv_paths(spark, folder), location)


def _paths_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The given paths, those whose files begin with the same line together; empty files are left out."""
    first = spark.read.option("recursiveFileLookup", True).text(paths).where(F.col("_metadata.file_block_start") == 0)
    placed = first.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"), "value")
    lines = placed.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    # One row per distinct header; together they hold each file's path once, as the caller does.
    groups = lines.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("paths").collect()
    return [[unquote(path) for path in group.paths] for group in groups]


def inferred_scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The files read with a header and inferred column types, aligned by column name.

    Headers may differ between files. Files with the same header are read together, so types are
    guessed once per header and not once per file; the reads are combined by column name, missing
    columns becoming NULL.
    """
    if not paths:
        raise csv_lines.NoEventFiles("no CSV files given")
    frames = [
        spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(group)
        for group in _paths_by_header(spark, list(paths))
    ]
    if not frames:
        raise csv_lines.NoEventFiles("all given CSV files are empty")
    # A column guessed differently under two headers (e.g. a number here, text there) is kept as text.
    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    frames = [f.withColumns({c: F.col(c).cast("string") for c in f.columns if c in mixed}) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def category_value(scan: DataFrame) -> DataFrame:
    """Summed price per category code over an inferred scan; unreadable prices count as NULL."""
    price = F.col("price").try_cast("double") if "price" in scan.columns else F.lit(None).cast("double")
    code = F.col("category_code").cast("string") if "category_code" in scan.columns else F.lit(None).cast("string")
    return scan.groupBy(code.alias("category_code")).agg(
        F.sum(F.when(~F.isnan(price), price).try_cast("decimal(18,2)")).cast("double").alias("total_price")
    )
