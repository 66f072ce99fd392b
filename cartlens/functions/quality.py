"""The five strict data-quality rules as NULL-safe boolean expressions.

Every flag is true or false, never NULL: a NULL predicate would silently drop a row from a
filter, so each rule states how it treats missing values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.events import price_or_null

# Event types the strict rules accept, compared exactly (case and spaces matter).
VALID_EVENT_TYPES = ("view", "cart", "purchase")

# Highest accepted price; prices must also be above zero.
PRICE_MAX = 50000.0

# Accepted event-time window, both bounds inclusive.
TIME_START = "2019-09-01 00:00:00"
TIME_END = "2019-12-31 00:00:00"

# Columns that must be present for a row to pass.
CRITICAL_COLUMNS = ("event_time", "event_type", "product_id", "user_id", "user_session", "price")

# Flag names as the quality report and the quarantine table spell them, in report order.
FLAG_NAMES = (
    "null_critical_fields",
    "invalid_event_type",
    "bad_price",
    "out_of_range_timestamp",
    "duplicate_events",
)


@dataclass(frozen=True)
class QualityRules:
    """Parameters of the strict rules; the defaults are the production thresholds."""

    time_start: str = TIME_START
    time_end: str = TIME_END
    price_max: float = PRICE_MAX
    valid_event_types: tuple[str, ...] = VALID_EVENT_TYPES


def null_critical() -> Column:
    checks = [F.col(c).isNull() for c in CRITICAL_COLUMNS if c != "price"]
    checks.append(price_or_null("price").isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def invalid_event_type(rules: QualityRules = QualityRules()) -> Column:
    return ~F.coalesce(F.col("event_type").isin(*rules.valid_event_types), F.lit(False))


def bad_price(rules: QualityRules = QualityRules()) -> Column:
    p = price_or_null("price")
    return F.coalesce((p <= 0) | (p > F.lit(rules.price_max)), F.lit(False))


def out_of_range_timestamp(rules: QualityRules = QualityRules()) -> Column:
    t = F.col("event_time")
    start = F.lit(rules.time_start).cast("timestamp_ntz")
    end = F.lit(rules.time_end).cast("timestamp_ntz")
    return F.coalesce((t < start) | (t > end), F.lit(False))
