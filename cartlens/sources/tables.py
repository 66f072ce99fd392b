"""Readers for the shop's Parquet tables, addressed by a data folder passed in by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.events import price_or_null
from cartlens.schemas import EVENT_COLUMNS, POSITION_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def normalise_events(df: DataFrame) -> DataFrame:
    """Positioned event rows with a NaN price read as NULL; other values as exported."""
    cols = [F.col(c) for c in POSITION_COLUMNS if c in df.columns]
    cols += [price_or_null("price").alias("price") if c == "price" else F.col(c) for c in EVENT_COLUMNS]
    return df.select(*cols)


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported event rows: ``source_file``, ``line_no`` and the nine event columns."""
    return normalise_events(read_table(spark, data_dir, "shop_events"))


def read_event_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_file_lines")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def read_known_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "known_categories")


def read_known_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "known_products")


def read_visit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of visits, in which a purchase ends what came before it."""
    return read_table(spark, data_dir, "visit_events")


SHOP_TABLES = ("shop_events", "event_file_lines", "load_runs", "known_categories", "known_products")


def register_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] = SHOP_TABLES) -> list[str]:
    """Register the data folder's tables as temporary views for ``spark.sql`` queries."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)
