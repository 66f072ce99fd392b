"""Fixed schemas of the event feed and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every event export must carry, in their standard order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Where a row came from; together they give the feed's source order.
POSITION_COLUMNS = ("source_file", "line_no")

# The strict rules' event key: a later row with the same key is a repeat.
EVENT_KEY = ("user_id", "product_id", "event_time", "event_type")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

POSITIONED_EVENT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + EVENT_SCHEMA.fields
)

MONEY = T.DecimalType(10, 2)

DIM_CATEGORY = T.StructType(
    [
        T.StructField("category_id", T.LongType(), False),
        T.StructField("category_code", T.StringType()),
        T.StructField("main_category", T.StringType(), False),
        T.StructField("sub_category", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("category_id", T.LongType(), False),
        T.StructField("brand", T.StringType()),
        T.StructField("base_price", MONEY),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("event_hour", T.TimestampNTZType(), False),
        T.StructField("year", T.ShortType(), False),
        T.StructField("month", T.ShortType(), False),
        T.StructField("day", T.ShortType(), False),
        T.StructField("hour", T.ShortType(), False),
        T.StructField("day_of_week", T.ShortType(), False),
        T.StructField("is_weekend", T.BooleanType(), False),
    ]
)

FACT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("event_time", T.TimestampNTZType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("user_session", T.StringType(), False),
        T.StructField("price", MONEY, False),
    ]
)

# Facts as stored by the incremental loader: numbered within their file, so that a forced reload
# of one file leaves the stored facts of all others as they are.
STORED_FACT_EVENTS = T.StructType(
    [T.StructField("event_no", T.LongType(), False)] + FACT_EVENTS.fields[1:] + [T.StructField("source_file", T.StringType(), False)]
)

PIPELINE_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("run_started_at", T.TimestampNTZType(), False),
        T.StructField("run_ended_at", T.TimestampNTZType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

QUALITY_MEASURES = (
    "total_rows_processed",
    "rows_dropped",
    "rows_passed",
    "pass_rate_pct",
    "null_critical_fields",
    "invalid_event_type",
    "bad_price",
    "out_of_range_timestamp",
    "duplicate_events",
)
