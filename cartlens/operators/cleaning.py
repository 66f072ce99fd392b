"""The light and filled cleaning paths.

* light: keep the positioned event columns and drop rows without a price. Repeats, zero or
  negative prices and unknown event types all stay. It feeds the clean-events reports and the
  light star.
* filled: remove whole-row repeats of the nine event columns, fill missing brand and category
  code with 'unknown', and add date, hour and weekday name. It feeds the daily sales mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.events import price_or_null, weekday_name
from cartlens.schemas import EVENT_COLUMNS, POSITION_COLUMNS

UNKNOWN = "unknown"


def clean_light(events: DataFrame) -> DataFrame:
    """Rows whose price is neither NULL nor NaN, with position and event columns unchanged."""
    cols = [c for c in POSITION_COLUMNS if c in events.columns] + list(EVENT_COLUMNS)
    return events.select(*cols).filter(price_or_null("price").isNotNull())


def dedup_exact(events: DataFrame) -> DataFrame:
    """One row per distinct nine-column tuple (NULLs equal, NaN price as NULL) with its copies.

    Grouping pre-aggregates on the map side, so a tuple repeated millions of times costs one
    partial row per task before the shuffle.
    """
    return (
        events.select(
            *[price_or_null("price").alias("price") if c == "price" else F.col(c) for c in EVENT_COLUMNS]
        )
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def fill_unknown(df: DataFrame) -> DataFrame:
    """NULL brand and category code read 'unknown'; an empty string stays as it is."""
    return df.withColumns(
        {
            "brand": F.coalesce(F.col("brand"), F.lit(UNKNOWN)),
            "category_code": F.coalesce(F.col("category_code"), F.lit(UNKNOWN)),
        }
    )


def time_features(df: DataFrame) -> DataFrame:
    """Adds event_date, event_hour (0-23) and day_of_week (English name); NULL for NULL time."""
    t = F.col("event_time")
    return df.withColumns(
        {
            "event_date": F.to_date(t),
            "event_hour": F.hour(t).cast("int"),
            "day_of_week": weekday_name(t),
        }
    )


def filled_events(events: DataFrame) -> DataFrame:
    """The filled event table: de-duplicated, labels filled, time features added."""
    distinct = dedup_exact(events).drop("copies")
    return time_features(fill_unknown(distinct))
