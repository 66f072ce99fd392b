"""A folder of Parquet tables: the warehouse the ETL and load jobs write.

Tables are directories under one root (shared storage on a cluster). Writes replace or
append whole files; readers always pass the table's fixed schema, because an empty table has
no data files to infer a schema from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Warehouse:
    """Parquet tables under ``root``, one folder each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, table: str) -> bool:
        fs, p = self._fs_path(self.path(table))
        return bool(fs.exists(p))

    def list_dirs(self, table: str) -> list[str]:
        """Names of sub-folders of a table (e.g. its partitions); file names, not data."""
        fs, p = self._fs_path(self.path(table))
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
        max_records_per_file: int | None = None,
    ) -> None:
        """Write a table; ``max_records_per_file`` caps file size (rows per file), not rows."""
        writer = df.write.mode(mode).option("compression", "zstd")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def create_if_missing(self, table: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless it exists; True when it was created."""
        if self.exists(table):
            return False
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(table))
        return True
