"""Session and user-lifecycle analytics on a star's facts.

A session is the (user_id, user_session) pair as given; sessions are not split by inactivity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.events import money_sum


def session_summary(facts: DataFrame) -> DataFrame:
    """One row per session: span, duration in whole seconds, facts per stage, purchase revenue."""
    t = F.col("event_type")
    is_purchase = t == "purchase"
    grouped = facts.groupBy("user_id", "user_session").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(money_sum(F.when(is_purchase, F.col("price"))), F.lit(0.0)).alias("revenue"),
    )
    return grouped.select(
        "user_id",
        "user_session",
        "started_at",
        "ended_at",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")).cast("long").alias("duration_sec"),
        "events",
        "views",
        "carts",
        "purchases",
        "revenue",
    )


def session_funnel(sessions: DataFrame) -> DataFrame:
    """One row: sessions, and how many reach viewing, carting, purchasing and all three."""
    v, c, p = (F.col(x) > 0 for x in ("views", "carts", "purchases"))
    return sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(v).alias("with_view"),
        F.count_if(c).alias("with_cart"),
        F.count_if(p).alias("with_purchase"),
        F.count_if(v & c & p).alias("full_funnel"),
    )


PERIODS = ("month", "week", "day")


def period_start(t: str, period: str):
    d = F.to_date(F.col(t))
    if period == "month":
        return F.trunc(d, "month")
    if period == "week":
        return F.date_sub(d, F.weekday(d))
    if period == "day":
        return d
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")


def _periods_between(start, end, period: str):
    if period == "month":
        return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    days = F.datediff(end, start)
    return days if period == "day" else F.floor(days / 7)


def cohort_retention(facts: DataFrame, period: str = "month") -> DataFrame:
    """Per cohort (first active period) and period index: active users, cohort size, retention.

    Facts shrink to distinct (user, period) pairs first; the per-user minimum then runs over
    those pairs, at most one row per period for any user, so a very active user is no hot spot.
    """
    active = (
        facts.filter(F.col("event_time").isNotNull())
        .select("user_id", period_start("event_time", period).alias("period"))
        .distinct()
    )
    by_user = Window.partitionBy("user_id")
    located = active.withColumn("cohort_start", F.min("period").over(by_user)).withColumn(
        "period_index", _periods_between(F.col("cohort_start"), F.col("period"), period).cast("int")
    )
    counts = located.groupBy("cohort_start", "period_index").agg(F.count(F.lit(1)).alias("active_users"))
    # Cohort sizes come from the small aggregated table, one row per cohort and period.
    sizes = counts.filter(F.col("period_index") == 0).select(
        "cohort_start", F.col("active_users").alias("cohort_size")
    )
    joined = counts.join(sizes, "cohort_start")
    return joined.select(
        "cohort_start",
        "period_index",
        "active_users",
        "cohort_size",
        F.round(F.col("active_users") * 100.0 / F.col("cohort_size"), 2).cast("double").alias("retention_pct"),
    )


def hourly_session_starts(sessions: DataFrame) -> DataFrame:
    """Sessions per hour of day in which they started, with their average length in seconds."""
    counts = sessions.groupBy(F.hour("started_at").cast("smallint").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.round(F.avg("duration_sec"), 2).alias("avg_duration_sec"),
    )
    # One row per hour of the day: at most 24 rows to order.
    return counts.coalesce(1).sortWithinPartitions("hour")
