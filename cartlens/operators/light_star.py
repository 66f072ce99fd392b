"""The light star schema, built from light-cleaned rows (price present, nothing else checked).

* dim_category: distinct (category id, code) pairs with both present; the sub category is the
  second code segment only. An id with two codes gives two rows (a key conflict that the
  integrity checks report).
* dim_product: per product over rows whose category is in dim_category: the smallest category
  id, any brand and the highest price; values may come from different rows.
* dim_date: per hour key, the earliest event time of the hour and its calendar parts, Sunday
  as day 0. The earlier variant keeps distinct truncated hours instead.
* fact_events: rows with product, user and session present whose product and hour exist.
  A product none of whose categories has a code has no facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.events import (
    calendar_parts,
    hour_key,
    hour_start,
    main_category_light,
    money,
    sub_category_light,
)

FACT_COLUMNS = ("event_time", "event_type", "product_id", "user_id", "user_session")


def dim_category(clean: DataFrame) -> DataFrame:
    pairs = (
        clean.filter(F.col("category_id").isNotNull() & F.col("category_code").isNotNull())
        .select("category_id", "category_code")
        .distinct()
    )
    return pairs.select(
        "category_id",
        "category_code",
        main_category_light("category_code").alias("main_category"),
        sub_category_light("category_code").alias("sub_category"),
    )


def _product_aggregate(rows: DataFrame) -> DataFrame:
    """Smallest category, smallest brand and highest price per product.

    A hash aggregate first reduces the rows to distinct (product, category, brand) triples;
    the text minimum, which Spark aggregates by sorting, then runs over those triples only.
    """
    triples = rows.groupBy("product_id", "category_id", "brand").agg(F.max("price").alias("price"))
    return triples.groupBy("product_id").agg(
        F.min("category_id").alias("category_id"),
        F.min("brand").alias("brand"),
        money(F.max("price")).alias("base_price"),
    )


def dim_product_any(clean: DataFrame) -> DataFrame:
    """Per product: some category and brand seen (the smallest), and the highest price."""
    return _product_aggregate(clean.filter(F.col("product_id").isNotNull()))


def dim_product(clean: DataFrame, categories: DataFrame) -> DataFrame:
    ids = categories.select("category_id").distinct()
    rows = clean.filter(F.col("product_id").isNotNull()).join(ids, on="category_id", how="left_semi")
    return _product_aggregate(rows)


def dim_date_distinct(clean: DataFrame) -> DataFrame:
    hours = clean.filter(F.col("event_time").isNotNull()).select(hour_start("event_time").alias("event_hour")).distinct()
    return hours.select(
        hour_key("event_hour").alias("date_key"), "event_hour", *calendar_parts("event_hour", sunday_first=True)
    )


def dim_date(clean: DataFrame) -> DataFrame:
    earliest = (
        clean.filter(F.col("event_time").isNotNull())
        .groupBy(hour_key("event_time").alias("date_key"))
        .agg(F.min("event_time").alias("event_hour"))
    )
    return earliest.select("date_key", "event_hour", *calendar_parts("event_hour", sunday_first=True))


def facts_unfiltered(clean: DataFrame) -> DataFrame:
    """Every clean row with its hour key and decimal price, before any dimension check."""
    return clean.select(
        "source_file",
        "line_no",
        hour_key("event_time").alias("date_key"),
        *FACT_COLUMNS,
        money("price").alias("price"),
    )


def fact_rows(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Facts that satisfy the star: hour, product, user and session present; product known.

    The hour dimension holds the hour of every clean row, so a fact's hour is known if it has one.
    """
    needed = ("date_key", "product_id", "user_id", "user_session")
    facts = facts_unfiltered(clean).dropna(subset=list(needed))
    return facts.join(products.select("product_id"), on="product_id", how="left_semi")


def fact_events(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with a distinct id per row (unique, not dense); stable once written."""
    facts = fact_rows(clean, products)
    return facts.select(
        F.monotonically_increasing_id().alias("event_id"), "date_key", *FACT_COLUMNS, "price"
    )
