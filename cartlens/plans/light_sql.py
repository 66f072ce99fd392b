"""SQL statements of the light-star results over the table ``shop_events``."""

from __future__ import annotations

from cartlens.plans.reports import CLEAN_LIGHT_SQL
from cartlens.plans.strict_sql import STAGE_ROW_COUNTS_SQL as _STAGE_TEMPLATE

_KEY = "CAST(strftime({t}, '%Y%m%d%H') AS INTEGER)"


def _parts_sunday0(h: str) -> str:
    return (
        f"CAST(year({h}) AS SMALLINT) AS year, CAST(month({h}) AS SMALLINT) AS month, "
        f"CAST(day({h}) AS SMALLINT) AS day, CAST(hour({h}) AS SMALLINT) AS hour, "
        f"CAST(dayofweek({h}) AS SMALLINT) AS day_of_week, dayofweek({h}) IN (0, 6) AS is_weekend"
    )


DIM_CATEGORY_LIGHT_SQL = f"""
SELECT category_id, category_code, split_part(category_code, '.', 1) AS main_category,
       split_part(category_code, '.', 2) AS sub_category
FROM (SELECT DISTINCT category_id, category_code FROM ({CLEAN_LIGHT_SQL})
      WHERE category_id IS NOT NULL AND category_code IS NOT NULL)
"""

DIM_PRODUCT_ANY_SQL = f"""
SELECT product_id, MIN(category_id) AS category_id, MIN(brand) AS brand,
       CAST(MAX(price) AS DECIMAL(10,2)) AS base_price
FROM ({CLEAN_LIGHT_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
"""

DIM_PRODUCT_LIGHT_SQL = f"""
SELECT product_id, MIN(category_id) AS category_id, MIN(brand) AS brand,
       CAST(MAX(price) AS DECIMAL(10,2)) AS base_price
FROM ({CLEAN_LIGHT_SQL})
WHERE product_id IS NOT NULL AND category_id IN (SELECT category_id FROM ({DIM_CATEGORY_LIGHT_SQL}))
GROUP BY product_id
"""

DIM_DATE_DISTINCT_SQL = f"""
SELECT {_KEY.format(t='h')} AS date_key, h AS event_hour, {_parts_sunday0('h')}
FROM (SELECT DISTINCT date_trunc('hour', event_time) AS h FROM ({CLEAN_LIGHT_SQL}) WHERE event_time IS NOT NULL)
"""

DIM_DATE_LIGHT_SQL = f"""
SELECT date_key, h AS event_hour, {_parts_sunday0('h')}
FROM (SELECT {_KEY.format(t='event_time')} AS date_key, MIN(event_time) AS h
      FROM ({CLEAN_LIGHT_SQL}) WHERE event_time IS NOT NULL GROUP BY 1)
"""

FACT_EVENTS_UNFILTERED_SQL = f"""
SELECT source_file, line_no, {_KEY.format(t='event_time')} AS date_key, event_time, event_type, product_id,
       user_id, user_session, CAST(price AS DECIMAL(10,2)) AS price
FROM ({CLEAN_LIGHT_SQL})
"""

LIGHT_FACTS_SQL = f"""
SELECT * FROM ({FACT_EVENTS_UNFILTERED_SQL})
WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
  AND product_id IN (SELECT product_id FROM ({DIM_PRODUCT_LIGHT_SQL}))
  AND date_key IN (SELECT date_key FROM ({DIM_DATE_LIGHT_SQL}))
"""

CATEGORY_VALUE_STAR_SQL = f"""
SELECT c.category_code, CAST(SUM(f.price) AS DOUBLE) AS revenue
FROM ({LIGHT_FACTS_SQL}) f JOIN ({DIM_PRODUCT_LIGHT_SQL}) p USING (product_id)
JOIN ({DIM_CATEGORY_LIGHT_SQL}) c ON c.category_id = p.category_id
GROUP BY c.category_code ORDER BY revenue DESC, c.category_code LIMIT 10
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT d.hour, COUNT(*) AS total_events
FROM ({LIGHT_FACTS_SQL}) f JOIN ({DIM_DATE_LIGHT_SQL}) d USING (date_key) GROUP BY d.hour
"""

STAGING_EVENTS_SQL = f"""
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events
"""

CHECK_ROW_CONSTRAINTS_SQL = f"""
WITH f AS ({FACT_EVENTS_UNFILTERED_SQL}),
rules AS (
  SELECT 'date_key_null' AS rule, date_key IS NULL AS bad, source_file, line_no FROM f
  UNION ALL SELECT 'event_time_null', event_time IS NULL, source_file, line_no FROM f
  UNION ALL SELECT 'event_type_null', event_type IS NULL, source_file, line_no FROM f
  UNION ALL SELECT 'product_id_null', product_id IS NULL, source_file, line_no FROM f
  UNION ALL SELECT 'user_id_null', user_id IS NULL, source_file, line_no FROM f
  UNION ALL SELECT 'user_session_null', user_session IS NULL, source_file, line_no FROM f
  UNION ALL SELECT 'price_null', price IS NULL, source_file, line_no FROM f
  UNION ALL SELECT 'event_type_invalid', event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'purchase'),
                   source_file, line_no FROM f
  UNION ALL SELECT 'price_negative', coalesce(price < 0, false), source_file, line_no FROM f)
SELECT rule, COUNT(*) FILTER (WHERE bad) AS violations,
       arg_min(source_file, (source_file, line_no)) FILTER (WHERE bad) AS first_file,
       arg_min(line_no, (source_file, line_no)) FILTER (WHERE bad) AS first_line_no
FROM rules GROUP BY rule
"""


def _key_check(table_sql: str, name: str, key: str, is_time: bool = False) -> str:
    text = f"strftime({key}, '%Y-%m-%d %H:%M:%S')" if is_time else f"CAST({key} AS VARCHAR)"
    return (
        f"SELECT '{name}' AS table_name, '{key}' AS key_column, {text} AS key_value, COUNT(*) AS occurrences "
        f"FROM ({table_sql}) GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    )


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    [
        _key_check(DIM_CATEGORY_LIGHT_SQL, "dim_category_light", "category_id"),
        _key_check(DIM_PRODUCT_LIGHT_SQL, "dim_product_light", "product_id"),
        _key_check(DIM_DATE_LIGHT_SQL, "dim_date_light", "date_key"),
        _key_check(DIM_DATE_LIGHT_SQL, "dim_date_light", "event_hour", is_time=True),
        _key_check("SELECT * FROM known_categories", "known_categories", "category_id"),
        _key_check("SELECT * FROM known_products", "known_products", "product_id"),
        _key_check("SELECT * FROM load_runs", "load_runs", "run_id"),
    ]
)


def _fk_check(child_sql: str, child_key: str, parent_sql: str, parent_key: str, relation: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, CAST({child_key} AS BIGINT) AS key_value, COUNT(*) AS child_rows "
        f"FROM ({child_sql}) WHERE {child_key} IS NOT NULL "
        f"AND {child_key} NOT IN (SELECT {parent_key} FROM ({parent_sql}) WHERE {parent_key} IS NOT NULL) "
        f"GROUP BY {child_key}"
    )


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    [
        _fk_check(DIM_PRODUCT_LIGHT_SQL, "category_id", DIM_CATEGORY_LIGHT_SQL, "category_id", "product_category"),
        _fk_check(
            "SELECT * FROM known_products", "category_id", "SELECT * FROM known_categories", "category_id",
            "stored_product_category",
        ),
        _fk_check(FACT_EVENTS_UNFILTERED_SQL, "date_key", DIM_DATE_LIGHT_SQL, "date_key", "fact_date"),
        _fk_check(FACT_EVENTS_UNFILTERED_SQL, "product_id", DIM_PRODUCT_LIGHT_SQL, "product_id", "fact_product"),
    ]
)

STAGE_ROW_COUNTS_SQL = _STAGE_TEMPLATE.replace("{light_facts}", LIGHT_FACTS_SQL)

CLEAN_LIGHT_EVENTS_SQL = f"""
SELECT source_file, line_no, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM ({CLEAN_LIGHT_SQL})
"""

HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS event_hour, event_type, COUNT(*) AS events
FROM ({CLEAN_LIGHT_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_CONVERSION_SQL = f"""
SELECT d.hour, COUNT(*) FILTER (WHERE f.event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE f.event_type = 'purchase') AS purchases,
       round(100.0::DOUBLE * COUNT(*) FILTER (WHERE f.event_type = 'purchase')
             / NULLIF(COUNT(*) FILTER (WHERE f.event_type = 'view'), 0), 2) AS conversion_rate_percent
FROM ({LIGHT_FACTS_SQL}) f JOIN ({DIM_DATE_LIGHT_SQL}) d USING (date_key) GROUP BY d.hour
"""
