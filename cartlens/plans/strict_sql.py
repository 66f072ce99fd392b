"""SQL statements of the strict-path results over the table ``shop_events``.

They restate each job with window functions in plain SQL, independent of the Spark plans
(which avoid key windows for skew reasons), so tests can compare the two.
"""

from __future__ import annotations

# The rows with NaN price read as NULL.
EVENTS_SQL = """
SELECT source_file, line_no, event_time, event_type, product_id, category_id, category_code, brand,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session
FROM shop_events
"""


def flagged_sql(scope: str = "") -> str:
    """Every row with its five flags; ``scope`` adds partition columns to the repeat search."""
    part = f"{scope}, " if scope else ""
    return f"""
SELECT *,
  (event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR user_id IS NULL
   OR user_session IS NULL OR price IS NULL) AS null_critical,
  NOT coalesce(event_type IN ('view', 'cart', 'purchase'), false) AS invalid_event_type,
  coalesce(price <= 0 OR price > 50000, false) AS bad_price,
  coalesce(event_time < TIMESTAMP '2019-09-01 00:00:00' OR event_time > TIMESTAMP '2019-12-31 00:00:00', false)
    AS out_of_range_timestamp,
  row_number() OVER (PARTITION BY {part}user_id, product_id, event_time, event_type
                     ORDER BY source_file, line_no) > 1 AS duplicate
FROM ({EVENTS_SQL})
"""

_ANY = "(null_critical OR invalid_event_type OR bad_price OR out_of_range_timestamp OR duplicate)"

FLAG_QUALITY_ROWS_SQL = f"""
SELECT source_file, line_no, null_critical, invalid_event_type, bad_price, out_of_range_timestamp, duplicate
FROM ({flagged_sql()})
"""

_REPORT_COLUMNS = f"""
  COUNT(*) AS total_rows_processed,
  COUNT(*) FILTER (WHERE {_ANY}) AS rows_dropped,
  COUNT(*) FILTER (WHERE NOT {_ANY}) AS rows_passed,
  coalesce(round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE NOT {_ANY}) / NULLIF(COUNT(*), 0), 2), 0)
    AS pass_rate_pct,
  COUNT(*) FILTER (WHERE null_critical) AS null_critical_fields,
  COUNT(*) FILTER (WHERE invalid_event_type) AS invalid_event_type,
  COUNT(*) FILTER (WHERE bad_price) AS bad_price,
  COUNT(*) FILTER (WHERE out_of_range_timestamp) AS out_of_range_timestamp,
  COUNT(*) FILTER (WHERE duplicate) AS duplicate_events
"""

QUALITY_REPORT_SQL = f"SELECT {_REPORT_COLUMNS} FROM ({flagged_sql()})"

QUALITY_REPORT_BY_FILE_SQL = (
    f"SELECT source_file, {_REPORT_COLUMNS} FROM ({flagged_sql('source_file')}) GROUP BY source_file"
)

CLEAN_STRICT_SQL = f"""
SELECT source_file, line_no, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM ({flagged_sql()}) WHERE NOT {_ANY}
"""

QUARANTINE_SQL = f"""
SELECT source_file, line_no, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session,
       list_filter([CASE WHEN null_critical THEN 'null_critical_fields' END,
                    CASE WHEN invalid_event_type THEN 'invalid_event_type' END,
                    CASE WHEN bad_price THEN 'bad_price' END,
                    CASE WHEN out_of_range_timestamp THEN 'out_of_range_timestamp' END,
                    CASE WHEN duplicate THEN 'duplicate_events' END], lambda x: x IS NOT NULL) AS reasons
FROM ({flagged_sql()}) WHERE {_ANY}
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT source_file, line_no, first_file, first_line_no FROM (
  SELECT source_file, line_no,
    first_value(source_file) OVER w AS first_file, first_value(line_no) OVER w AS first_line_no,
    row_number() OVER w AS rn
  FROM shop_events
  WINDOW w AS (PARTITION BY user_id, product_id, event_time, event_type ORDER BY source_file, line_no))
WHERE rn > 1
"""

CROSS_FILE_DUPLICATES_SQL = """
SELECT source_file, line_no, first_file FROM (
  SELECT source_file, line_no,
    min(source_file) OVER (PARTITION BY user_id, product_id, event_time, event_type) AS first_file
  FROM shop_events)
WHERE source_file > first_file
"""

LOAD_SUMMARY_SQL = f"""
WITH per_file AS (
  SELECT source_file, COUNT(*) FILTER (WHERE NOT {_ANY}) AS rows_loaded
  FROM ({flagged_sql('source_file')}) GROUP BY source_file)
SELECT source_file, rows_loaded FROM per_file
UNION ALL SELECT 'COMBINED', CAST(coalesce(SUM(rows_loaded), 0) AS BIGINT) FROM per_file
"""

SOURCE_FILE_STATS_SQL = """
SELECT source_file, COUNT(*) AS rows_extracted, MIN(event_time) AS first_event_time,
       MAX(event_time) AS last_event_time
FROM shop_events GROUP BY source_file
"""

# ---------------------------------------------------------------------------------------------
# The strict star.

DIM_CATEGORY_STRICT_SQL = f"""
SELECT category_id, category_code,
       CASE WHEN category_code IS NULL THEN 'unknown' ELSE split_part(category_code, '.', 1) END AS main_category,
       CASE WHEN strpos(category_code, '.') > 0 THEN substr(category_code, strpos(category_code, '.') + 1) END
         AS sub_category
FROM (SELECT category_id, category_code,
             row_number() OVER (PARTITION BY category_id ORDER BY source_file, line_no) AS rn
      FROM ({CLEAN_STRICT_SQL}) WHERE category_id IS NOT NULL)
WHERE rn = 1
"""

CHOSEN_PRODUCT_SQL = f"""
SELECT product_id, category_id, brand, CAST(price AS DECIMAL(10,2)) AS base_price, facts FROM (
  SELECT product_id, category_id, brand, price,
         row_number() OVER (PARTITION BY product_id ORDER BY price DESC, source_file DESC, line_no DESC) AS rn,
         COUNT(*) OVER (PARTITION BY product_id) AS facts
  FROM ({CLEAN_STRICT_SQL}) WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

DIM_PRODUCT_STRICT_SQL = f"""
SELECT product_id, category_id, brand, base_price FROM ({CHOSEN_PRODUCT_SQL})
WHERE category_id IN (SELECT category_id FROM ({DIM_CATEGORY_STRICT_SQL}))
"""

ORPHAN_PRODUCTS_SQL = f"""
SELECT product_id, category_id, facts FROM ({CHOSEN_PRODUCT_SQL})
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM ({DIM_CATEGORY_STRICT_SQL}))
"""

DIM_DATE_STRICT_SQL = f"""
SELECT CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS date_key, h AS event_hour,
       CAST(year(h) AS SMALLINT) AS year, CAST(month(h) AS SMALLINT) AS month, CAST(day(h) AS SMALLINT) AS day,
       CAST(hour(h) AS SMALLINT) AS hour, CAST(isodow(h) - 1 AS SMALLINT) AS day_of_week,
       isodow(h) - 1 >= 5 AS is_weekend
FROM (SELECT DISTINCT date_trunc('hour', event_time) AS h FROM ({CLEAN_STRICT_SQL}))
"""

STRICT_FACTS_SQL = f"""
SELECT CAST(strftime(event_time, '%Y%m%d%H') AS INTEGER) AS date_key, event_time, event_type, product_id,
       user_id, user_session, CAST(price AS DECIMAL(10,2)) AS price, source_file, line_no
FROM ({CLEAN_STRICT_SQL})
"""

BUILD_STRICT_STAR_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, line_no) AS event_id, date_key, event_time, event_type,
       product_id, user_id, user_session, price
FROM ({STRICT_FACTS_SQL})
"""

MONTHLY_REVENUE_SQL = f"""
SELECT d.year, d.month, CAST(SUM(f.price) AS DOUBLE) AS revenue
FROM ({STRICT_FACTS_SQL}) f JOIN ({DIM_DATE_STRICT_SQL}) d USING (date_key)
WHERE f.event_type = 'purchase' GROUP BY d.year, d.month
"""

MAIN_CATEGORY_SALES_SQL = f"""
SELECT c.main_category,
       COUNT(*) FILTER (WHERE f.event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE f.event_type = 'purchase') AS purchases,
       coalesce(CAST(SUM(f.price) FILTER (WHERE f.event_type = 'purchase') AS DOUBLE), 0) AS revenue,
       COUNT(DISTINCT f.user_id) FILTER (WHERE f.event_type = 'purchase') AS buyers
FROM ({STRICT_FACTS_SQL}) f JOIN ({DIM_PRODUCT_STRICT_SQL}) p USING (product_id)
JOIN ({DIM_CATEGORY_STRICT_SQL}) c ON c.category_id = p.category_id
GROUP BY c.main_category
"""

SESSION_SUMMARY_SQL = f"""
SELECT user_id, user_session, MIN(event_time) AS started_at, MAX(event_time) AS ended_at,
       date_diff('second', MIN(event_time), MAX(event_time)) AS duration_sec,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(CAST(SUM(price) FILTER (WHERE event_type = 'purchase') AS DOUBLE), 0) AS revenue
FROM ({STRICT_FACTS_SQL}) GROUP BY user_id, user_session
"""

SESSION_FUNNEL_SQL = f"""
SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE views > 0) AS with_view,
       COUNT(*) FILTER (WHERE carts > 0) AS with_cart, COUNT(*) FILTER (WHERE purchases > 0) AS with_purchase,
       COUNT(*) FILTER (WHERE views > 0 AND carts > 0 AND purchases > 0) AS full_funnel
FROM ({SESSION_SUMMARY_SQL})
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS period
                FROM ({STRICT_FACTS_SQL})),
located AS (SELECT user_id, period, MIN(period) OVER (PARTITION BY user_id) AS cohort_start FROM active),
counts AS (SELECT cohort_start, CAST(date_diff('month', cohort_start, period) AS INTEGER) AS period_index,
                  COUNT(*) AS active_users FROM located GROUP BY 1, 2)
SELECT c.cohort_start, c.period_index, c.active_users, s.active_users AS cohort_size,
       round(c.active_users * 100.0::DOUBLE / s.active_users, 2) AS retention_pct
FROM counts c JOIN counts s ON s.cohort_start = c.cohort_start AND s.period_index = 0
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, COUNT(*) AS row_count FROM shop_events
UNION ALL SELECT 'clean_light', COUNT(*) FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price)
UNION ALL SELECT 'clean_strict', COUNT(*) FROM ({CLEAN_STRICT_SQL})
UNION ALL SELECT 'filled', COUNT(*) FROM (SELECT DISTINCT event_time, event_type, product_id, category_id,
    category_code, brand, CASE WHEN isnan(price) THEN NULL ELSE price END, user_id, user_session FROM shop_events)
UNION ALL SELECT 'light_facts', COUNT(*) FROM ({{light_facts}})
UNION ALL SELECT 'strict_facts', COUNT(*) FROM ({CLEAN_STRICT_SQL})
"""


def cohort_retention_sql(period: str = "month") -> str:
    """Cohort retention for a 'month', 'week' (Monday start) or 'day' period."""
    trunc = {"month": "month", "week": "week", "day": "day"}[period]
    index = {
        "month": "date_diff('month', cohort_start, period)",
        "week": "CAST(floor(date_diff('day', cohort_start, period) / 7) AS INTEGER)",
        "day": "date_diff('day', cohort_start, period)",
    }[period]
    return f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('{trunc}', event_time) AS DATE) AS period
                FROM ({STRICT_FACTS_SQL})),
located AS (SELECT user_id, period, MIN(period) OVER (PARTITION BY user_id) AS cohort_start FROM active),
counts AS (SELECT cohort_start, CAST({index} AS INTEGER) AS period_index, COUNT(*) AS active_users
           FROM located GROUP BY 1, 2)
SELECT c.cohort_start, c.period_index, c.active_users, s.active_users AS cohort_size,
       round(c.active_users * 100.0::DOUBLE / s.active_users, 2) AS retention_pct
FROM counts c JOIN counts s ON s.cohort_start = c.cohort_start AND s.period_index = 0
"""

HOURLY_SESSION_STARTS_SQL = f"""
SELECT CAST(hour(started_at) AS SMALLINT) AS hour, COUNT(*) AS sessions,
       round(AVG(duration_sec), 2) AS avg_duration_sec
FROM ({SESSION_SUMMARY_SQL}) GROUP BY 1
"""

STRICT_STAR_FOR_FILE_SQL = f"""
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS event_id,
       CAST(strftime(event_time, '%Y%m%d%H') AS INTEGER) AS date_key, event_time, event_type, product_id,
       user_id, user_session, CAST(price AS DECIMAL(10,2)) AS price
FROM ({flagged_sql('source_file')}) WHERE NOT {_ANY}
"""

FACTS_BY_MONTH_SQL = f"""
SELECT year(event_time) AS year, month(event_time) AS month, COUNT(*) AS facts,
       MIN(event_time) AS first_event_time, MAX(event_time) AS last_event_time
FROM ({STRICT_FACTS_SQL}) GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, user_session, product_id FROM ({STRICT_FACTS_SQL}) WHERE event_type = 'purchase'),
     totals AS (SELECT product_id, COUNT(*) AS baskets FROM bought GROUP BY product_id),
     pairs AS (
       SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
       FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.user_session = b.user_session AND a.product_id < b.product_id
       GROUP BY ALL)
SELECT product_a, product_b, pairs.baskets, ta.baskets AS baskets_a, tb.baskets AS baskets_b
FROM pairs JOIN totals ta ON ta.product_id = product_a JOIN totals tb ON tb.product_id = product_b
"""

PREVIEW_EVENTS_SQL = """
SELECT source_file, line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events ORDER BY source_file, line_no LIMIT 5
"""
