"""Dense, gap-free ids in a total order without sending every row to one task.

A global ``row_number()`` has no partition key, so Spark moves all rows into a single task.
Instead the rows are range-partitioned on the order columns (sampled bounds, so a large file
spreads over many ranges), sorted within each range and tagged with their range number and
offset inside it. The tagged rows are written once to the checkpoint folder, which fixes the
assignment and cuts the lineage; then one small aggregate counts rows per range, the running
offsets of those counts (one value per range) are broadcast, and each row's id is its range's
offset plus its position in the range.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import checkpoint_dir

_PART_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33
ROWS_PER_RANGE = 2_000_000  # rows per range task when the number of ranges is derived


class Scratch:
    """Intermediate copies under the checkpoint folder, removed when the job is done.

    ``with Scratch(spark) as scratch: ...`` removes, on exit, exactly the folders this object
    created; outputs that must outlive the job are written elsewhere first.
    """

    def __init__(self, spark):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.remove()

    def new_path(self, label: str) -> str:
        path = f"{checkpoint_dir(self.spark).rstrip('/')}/cartlens-{label}-{uuid.uuid4().hex}"
        self.paths.append(path)
        return path

    def materialise(self, df: DataFrame, label: str = "stage") -> DataFrame:
        path = self.new_path(label)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.paths = []


def materialise(df: DataFrame, label: str = "stage", scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back.

    With ``scratch``, the folder is removed when that scratch space is closed.
    """
    if scratch is not None:
        return scratch.materialise(df, label)
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cartlens-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def with_dense_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str = "event_id",
    start: int = 1,
    num_ranges: int | None = None,
    scratch: Scratch | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """``df`` with ``id_col`` = start, start+1, ... following ``order`` (ascending).

    Without ``num_ranges``, the rows are counted first and split into enough ranges that
    none holds more than about ``rows_per_range`` rows (and at least the shuffle partitions).
    """
    spark = df.sparkSession
    n = num_ranges
    if n is None:
        rows = df.count()
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_range), 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialise(ranged.withColumn("_mid", F.monotonically_increasing_id()), "dense-ids", scratch)
    part = F.shiftright(F.col("_mid"), _PART_BITS).alias("_part")
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    counts = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the offset is the number of rows in all earlier ranges. The window
    # runs over the range counts only (as many rows as ranges), never over event rows.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("long"))
    out = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _PART_BITS)).join(
        F.broadcast(offsets), on="_part", how="inner"
    )
    return out.withColumn(id_col, F.col("_start") + F.col("_offset") + pos).drop(
        "_mid", "_part", "_offset", "_start"
    )
