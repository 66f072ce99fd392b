"""Column expressions over event rows. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as Python's and pandas' calendars name them.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Wide enough for any price sum; prices carry at most two decimals, so the sum is exact.
_MONEY_SUM = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_or_null(c: str | Column = "price") -> Column:
    """The price with NaN read as NULL, as the exports mean it."""
    p = col(c)
    return F.when(~F.isnan(p), p)


def money_sum(c: str | Column = "price") -> Column:
    """Exact sum of prices returned as double; independent of row order and partitioning."""
    return F.sum(col(c).try_cast(_MONEY_SUM)).cast("double")


def money(c: str | Column = "price") -> Column:
    """A price stored as decimal(10,2); out-of-range values become NULL instead of failing."""
    return col(c).try_cast("decimal(10,2)")


def hour_start(t: str | Column = "event_time") -> Column:
    """The timestamp truncated to its hour, kept as wall-clock time without zone."""
    t = col(t)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def hour_key(t: str | Column = "event_time") -> Column:
    """The hour as the integer YYYYMMDDHH; NULL for a NULL time."""
    t = col(t)
    return (
        F.year(t) * 1000000 + F.month(t) * 10000 + F.dayofmonth(t) * 100 + F.hour(t)
    ).cast("int")


def weekday_monday0(t: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col(t))


def weekday_sunday0(t: str | Column) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return F.dayofweek(col(t)) - 1


def weekday_name(t: str | Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    t = col(t)
    return F.when(t.isNotNull(), F.get(names, F.weekday(t)))


def calendar_parts(t: str | Column, sunday_first: bool) -> list[Column]:
    """year, month, day, hour, day_of_week and is_weekend columns of a time."""
    t = col(t)
    if sunday_first:
        dow = weekday_sunday0(t)
        weekend = dow.isin(0, 6)
    else:
        dow = weekday_monday0(t)
        weekend = dow >= 5
    return [
        F.year(t).cast("smallint").alias("year"),
        F.month(t).cast("smallint").alias("month"),
        F.dayofmonth(t).cast("smallint").alias("day"),
        F.hour(t).cast("smallint").alias("hour"),
        dow.cast("smallint").alias("day_of_week"),
        weekend.alias("is_weekend"),
    ]


def main_category_strict(code: str | Column = "category_code") -> Column:
    """Text before the first dot, the whole code without a dot, 'unknown' without a code."""
    return F.coalesce(F.get(F.split(col(code), r"\.", 2), 0), F.lit("unknown"))


def sub_category_strict(code: str | Column = "category_code") -> Column:
    """Everything after the first dot; NULL without a dot or a code."""
    return F.get(F.split(col(code), r"\.", 2), 1)


def main_category_light(code: str | Column = "category_code") -> Column:
    """First dot-separated segment."""
    return F.split_part(col(code), F.lit("."), F.lit(1))


def sub_category_light(code: str | Column = "category_code") -> Column:
    """Second dot-separated segment only, '' when there is none."""
    return F.split_part(col(code), F.lit("."), F.lit(2))


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(c, places)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole in double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
