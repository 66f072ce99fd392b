"""Reports over the event feed and its light-cleaned rows.

Each function takes the DataFrame it reports on and returns the report as a DataFrame; the
``*_SQL`` constants state the same result in plain SQL over the table ``shop_events`` so that
tests can check the Spark plan against an independent engine.

Several historical "revenue" figures add up the prices of every event type, views and carts
included (``daily_event_totals``, ``event_type_totals``, ``category_value_raw``); the purchase
revenue reports filter to purchases first. Money is summed as exact decimals and returned as
double, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.events import money_sum, percent, price_or_null, round_half_up
from cartlens.operators.topk import top_k

# ---------------------------------------------------------------------------------------------
# Shared SQL fragments. The light-cleaned rows are the export rows that carry a price.
CLEAN_LIGHT_SQL = (
    "SELECT * FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price)"
)
_MONEY = "CAST(SUM(CAST({} AS DECIMAL(18,2))) AS DOUBLE)"


def _money_sql(c: str = "price") -> str:
    return _MONEY.format(c)


# ---------------------------------------------------------------------------------------------
# Over all raw rows.


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM shop_events"


def avg_price(events: DataFrame) -> DataFrame:
    """Mean price over every row and type; NULL and NaN prices ignored; NULL if none remain."""
    p = price_or_null("price")
    return events.agg(F.try_divide(money_sum(p), F.count(p).cast("double")).alias("avg_price"))


AVG_PRICE_SQL = f"""
SELECT CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(price), 0) AS avg_price
FROM shop_events WHERE price IS NULL OR NOT isnan(price)
"""


def top_brands_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the most rows of any type; NULL brand excluded."""
    counts = events.filter(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "count", ["brand"], k)


TOP_BRANDS_BY_EVENTS_SQL = """
SELECT brand, COUNT(*) AS count FROM shop_events WHERE brand IS NOT NULL
GROUP BY brand ORDER BY count DESC, brand ASC LIMIT 10
"""


def category_value_raw(events: DataFrame) -> DataFrame:
    """Summed price per category code over every row and type; no limit."""
    return events.groupBy("category_code").agg(money_sum(price_or_null("price")).alias("total_price"))


CATEGORY_VALUE_RAW_SQL = f"""
SELECT category_code, {_money_sql("CASE WHEN isnan(price) THEN NULL ELSE price END")} AS total_price
FROM shop_events GROUP BY category_code
"""

# ---------------------------------------------------------------------------------------------
# Over light-cleaned rows (repeats kept).


def event_type_counts(clean: DataFrame) -> DataFrame:
    """The event funnel: rows per exact event type, NULL its own group."""
    return clean.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))


EVENT_TYPE_COUNTS_SQL = f"""
SELECT event_type, COUNT(*) AS total FROM ({CLEAN_LIGHT_SQL}) GROUP BY event_type
"""


def event_type_totals(clean: DataFrame) -> DataFrame:
    """Rows and summed price per event type."""
    return clean.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("total_events"), money_sum("price").alias("total_revenue")
    )


EVENT_TYPE_TOTALS_SQL = f"""
SELECT event_type, COUNT(*) AS total_events, {_money_sql()} AS total_revenue
FROM ({CLEAN_LIGHT_SQL}) GROUP BY event_type
"""


def daily_event_totals(clean: DataFrame) -> DataFrame:
    """The analytics mart: rows and summed price per day and event type, all types."""
    return clean.groupBy(F.to_date("event_time").alias("event_date"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("total_events"), money_sum("price").alias("total_revenue")
    )


DAILY_EVENT_TOTALS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, event_type, COUNT(*) AS total_events,
       {_money_sql()} AS total_revenue
FROM ({CLEAN_LIGHT_SQL}) GROUP BY 1, 2
"""


def earliest_daily_totals(daily_totals: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of the analytics mart by date, then event type, NULLs last."""
    return daily_totals.orderBy(F.asc_nulls_last("event_date"), F.asc_nulls_last("event_type")).limit(k)


EARLIEST_DAILY_TOTALS_SQL = f"""
SELECT * FROM ({DAILY_EVENT_TOTALS_SQL}) ORDER BY event_date ASC NULLS LAST, event_type ASC NULLS LAST
LIMIT 10
"""


def top_users(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most rows; a NULL user competes."""
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"))
    return top_k(counts, "total_events", ["user_id"], k)


TOP_USERS_SQL = f"""
SELECT user_id, COUNT(*) AS total_events FROM ({CLEAN_LIGHT_SQL}) GROUP BY user_id
ORDER BY total_events DESC, user_id ASC NULLS LAST LIMIT 10
"""


def _of_type(clean: DataFrame, event_type: str) -> DataFrame:
    return clean.filter(F.col("event_type") == event_type)


def top_viewed_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most 'view' rows; a NULL product competes."""
    counts = _of_type(clean, "view").groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    return top_k(counts, "views", ["product_id"], k)


TOP_VIEWED_PRODUCTS_SQL = f"""
SELECT product_id, COUNT(*) AS views FROM ({CLEAN_LIGHT_SQL}) WHERE event_type = 'view'
GROUP BY product_id ORDER BY views DESC, product_id ASC NULLS LAST LIMIT 10
"""


def top_products_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest purchase revenue."""
    sums = _of_type(clean, "purchase").groupBy("product_id").agg(money_sum("price").alias("revenue"))
    return top_k(sums, "revenue", ["product_id"], k)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_id, {_money_sql()} AS revenue FROM ({CLEAN_LIGHT_SQL}) WHERE event_type = 'purchase'
GROUP BY product_id ORDER BY revenue DESC, product_id ASC NULLS LAST LIMIT 10
"""


def top_categories_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k category codes with the highest purchase revenue; a missing code competes."""
    sums = _of_type(clean, "purchase").groupBy("category_code").agg(
        money_sum("price").alias("total_revenue")
    )
    return top_k(sums, "total_revenue", ["category_code"], k)


TOP_CATEGORIES_BY_REVENUE_SQL = f"""
SELECT category_code, {_money_sql()} AS total_revenue FROM ({CLEAN_LIGHT_SQL})
WHERE event_type = 'purchase' GROUP BY category_code
ORDER BY total_revenue DESC, category_code ASC NULLS LAST LIMIT 10
"""


def category_revenue_series(top_categories: DataFrame) -> DataFrame:
    """The chart series: the top categories with the missing-code row removed, not refilled."""
    return top_categories.filter(F.col("category_code").isNotNull()).select(
        "category_code", F.col("total_revenue").alias("revenue")
    )


CATEGORY_REVENUE_SERIES_SQL = f"""
SELECT category_code, total_revenue AS revenue FROM ({TOP_CATEGORIES_BY_REVENUE_SQL})
WHERE category_code IS NOT NULL
"""


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Purchase revenue per calendar day; days without purchases are absent."""
    return _of_type(clean, "purchase").groupBy(F.to_date("event_time").alias("date")).agg(
        money_sum("price").alias("daily_revenue")
    )


DAILY_REVENUE_SQL = f"""
SELECT CAST(event_time AS DATE) AS date, {_money_sql()} AS daily_revenue
FROM ({CLEAN_LIGHT_SQL}) WHERE event_type = 'purchase' GROUP BY 1
"""


def top_brands_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest purchase revenue; missing brands dropped before ranking."""
    sums = (
        _of_type(clean, "purchase")
        .filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(money_sum("price").alias("revenue"))
    )
    return top_k(sums, "revenue", ["brand"], k)


TOP_BRANDS_BY_REVENUE_SQL = f"""
SELECT brand, {_money_sql()} AS revenue FROM ({CLEAN_LIGHT_SQL})
WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY brand
ORDER BY revenue DESC, brand ASC LIMIT 10
"""


def conversion_rate(clean: DataFrame) -> DataFrame:
    """One row: view and purchase row counts (NULL when none) and their percentage."""
    views = F.nullif(F.count_if(F.col("event_type") == "view"), F.lit(0))
    purchases = F.nullif(F.count_if(F.col("event_type") == "purchase"), F.lit(0))
    counted = clean.agg(views.alias("views"), purchases.alias("purchases"))
    return counted.withColumn(
        "conversion_rate_percent", round_half_up(percent(F.col("purchases"), F.col("views")))
    )


CONVERSION_RATE_SQL = f"""
WITH c AS (
  SELECT NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS views,
         NULLIF(COUNT(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchases
  FROM ({CLEAN_LIGHT_SQL}))
SELECT views, purchases, round(100.0::DOUBLE * purchases / views, 2) AS conversion_rate_percent FROM c
"""


def daily_funnel(clean: DataFrame) -> DataFrame:
    """Per day: view, cart and purchase rows and the view-to-purchase percentage."""
    t = F.col("event_type")
    counted = clean.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "purchase").alias("purchases"),
    )
    return counted.withColumn(
        "conversion_rate_percent", round_half_up(percent(F.col("purchases"), F.col("views")))
    )


DAILY_FUNNEL_SQL = f"""
WITH c AS (
  SELECT CAST(event_time AS DATE) AS date,
         COUNT(*) FILTER (WHERE event_type = 'view') AS views,
         COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM ({CLEAN_LIGHT_SQL}) GROUP BY 1)
SELECT date, views, carts, purchases,
       round(100.0::DOUBLE * purchases / NULLIF(views, 0), 2) AS conversion_rate_percent FROM c
"""

# ---------------------------------------------------------------------------------------------
# Over the filled event table.

FILLED_EVENTS_SQL = """
SELECT *, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour,
       dayname(event_time) AS day_of_week
FROM (
  SELECT event_time, event_type, product_id, category_id, coalesce(category_code, 'unknown') AS category_code,
         coalesce(brand, 'unknown') AS brand, price, user_id, user_session
  FROM (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand,
               CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
        FROM shop_events))
"""

DEDUP_EXACT_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       COUNT(*) AS copies
FROM (SELECT event_time, event_type, product_id, category_id, category_code, brand,
             CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session FROM shop_events)
GROUP BY ALL
"""


def top_brands_filled(filled: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the most de-duplicated rows; 'unknown' competes as a brand."""
    counts = filled.groupBy("brand").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, "cnt", ["brand"], k)


TOP_BRANDS_FILLED_SQL = f"""
SELECT brand, COUNT(*) AS cnt FROM ({FILLED_EVENTS_SQL}) GROUP BY brand
ORDER BY cnt DESC, brand ASC LIMIT 10
"""


def daily_sales(filled: DataFrame) -> DataFrame:
    """Per day: purchase rows (NULL-price purchases included) and their summed price."""
    return (
        filled.filter(F.col("event_type") == "purchase")
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("total_events"), money_sum("price").alias("total_revenue"))
    )


DAILY_SALES_SQL = f"""
SELECT event_date, COUNT(*) AS total_events, {_money_sql()} AS total_revenue
FROM ({FILLED_EVENTS_SQL}) WHERE event_type = 'purchase' GROUP BY event_date
"""
