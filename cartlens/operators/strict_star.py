"""The strict star schema, built from the rows that pass the strict rules.

* dim_category: per non-NULL category id, the code of its first row in source order (even a
  NULL code), split at the first dot into main and sub category.
* dim_product: per non-NULL product, category, brand and base price all from its single
  highest-priced row, the latest in source order winning ties. Products whose chosen category
  is NULL or absent from dim_category are left out and reported as orphans.
* dim_date: one row per observed event hour, Monday as day 0.
* fact_events: one row per clean row, with a dense event id in source order and the hour key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.events import (
    calendar_parts,
    hour_key,
    hour_start,
    main_category_strict,
    money,
    sub_category_strict,
)
from cartlens.operators.dense_ids import with_dense_ids

FACT_COLUMNS = ("event_time", "event_type", "product_id", "user_id", "user_session")


def _with_file(scope: Sequence[str]) -> list[str]:
    """The scope columns plus ``source_file``, once."""
    return list(scope) + ([] if "source_file" in scope else ["source_file"])


def _position():
    return F.struct(F.col("source_file"), F.col("line_no"))


def dim_category(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL category id (within ``scope``, e.g. per file): first code, split.

    A hash aggregate first reduces the rows to distinct (category, code, file) combinations
    with their first line; the first-in-source-order pick then runs over that small table.
    """
    combos = (
        clean.filter(F.col("category_id").isNotNull())
        .groupBy(*_with_file(scope), "category_id", "category_code")
        .agg(F.min("line_no").alias("line_no"))
    )
    firsts = combos.groupBy(*scope, "category_id").agg(
        F.min_by("category_code", _position()).alias("category_code")
    )
    return firsts.select(
        *scope,
        "category_id",
        "category_code",
        main_category_strict("category_code").alias("main_category"),
        sub_category_strict("category_code").alias("sub_category"),
    )


def chosen_product_rows(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL product: its highest-priced row (latest on ties) and its clean row count.

    A hash aggregate first reduces the rows to distinct (product, category, brand, price,
    file) combinations with their last line and row count; the pick runs over those.
    """
    combos = (
        clean.filter(F.col("product_id").isNotNull())
        .groupBy(*_with_file(scope), "product_id", "category_id", "brand", "price")
        .agg(F.max("line_no").alias("line_no"), F.count(F.lit(1)).alias("_rows"))
    )
    picked = combos.groupBy(*scope, "product_id").agg(
        F.max_by(
            F.struct("category_id", "brand", "price"),
            F.struct(F.col("price"), F.col("source_file"), F.col("line_no")),
        ).alias("_row"),
        F.sum("_rows").cast("long").alias("facts"),
    )
    return picked.select(
        *scope,
        "product_id",
        F.col("_row.category_id").alias("category_id"),
        F.col("_row.brand").alias("brand"),
        money("_row.price").alias("base_price"),
        "facts",
    )


def keep_known_categories(chosen: DataFrame, categories: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Chosen product rows whose category exists (within ``scope``), as dimension rows."""
    known = categories.select(*scope, "category_id")
    return chosen.join(known, on=known.columns, how="left_semi").select(*scope, "product_id", "category_id", "brand", "base_price")


def orphans_of(chosen: DataFrame, categories: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Chosen product rows whose category is NULL or unknown, with their clean row counts."""
    known = categories.select(*scope, "category_id")
    return chosen.join(known, on=known.columns, how="left_anti").select(*scope, "product_id", "category_id", "facts")


def dim_product(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose chosen row's category exists in the category dimension."""
    return keep_known_categories(chosen_product_rows(clean), categories)


def orphan_products(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Products left out of dim_product: chosen category NULL or unknown; with clean row count."""
    return orphans_of(chosen_product_rows(clean), categories)


def dim_date(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per observed hour (within ``scope``), Monday as day 0."""
    hours = (
        clean.filter(F.col("event_time").isNotNull())
        .select(*scope, hour_start("event_time").alias("event_hour"))
        .distinct()
    )
    return hours.select(
        *scope,
        hour_key("event_hour").alias("date_key"),
        "event_hour",
        *calendar_parts("event_hour", sunday_first=False),
    )


def fact_rows(clean: DataFrame) -> DataFrame:
    """Fact columns without the id, plus the position, for reports that need no id."""
    return clean.select(
        "source_file",
        "line_no",
        hour_key("event_time").alias("date_key"),
        *FACT_COLUMNS,
        money("price").alias("price"),
    )


def fact_events(clean: DataFrame, start: int = 1, scratch=None) -> DataFrame:
    """The fact table with dense ids ``start``, ``start+1``, ... in source order."""
    with_ids = with_dense_ids(fact_rows(clean), ["source_file", "line_no"], "event_id", start, scratch=scratch)
    return with_ids.select("event_id", "date_key", *FACT_COLUMNS, "price")


def facts_by_place(clean: DataFrame, scope: Sequence[str] = (), id_col: str = "event_id") -> DataFrame:
    """As ``fact_events``, from rows with their places; ids start again for each ``scope`` (e.g. per file).

    ``clean`` is a stored table of clean rows with their places, of which one small aggregate finds how
    many facts each block of the source order holds; the rows themselves are not shuffled.
    """
    counts = clean.groupBy(*scope, "_block").agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: the facts of all earlier blocks.
    earlier = Window.partitionBy(*scope).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    rows = clean.select(*scope, "_block", "_no", hour_key("event_time").alias("date_key"), *FACT_COLUMNS, money("price").alias("price"))
    numbered = rows.join(F.broadcast(offsets), "_block").withColumn(id_col, F.col("_offset") + F.col("_no"))
    return numbered.select(*scope, id_col, "date_key", *FACT_COLUMNS, "price")
