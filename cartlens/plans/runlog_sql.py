"""SQL statements of the run-log and merge results over the stored tables."""

from __future__ import annotations

from cartlens.plans.strict_sql import DIM_CATEGORY_STRICT_SQL, DIM_PRODUCT_STRICT_SQL

FILES_TO_LOAD_SQL = """
WITH files AS (SELECT DISTINCT source_file FROM shop_events),
per_file AS (SELECT source_file, COUNT(*) AS attempts, arg_max(status, run_id) AS last_status,
                    COUNT(*) FILTER (WHERE status = 'success') AS successes
             FROM load_runs GROUP BY source_file)
SELECT f.source_file, coalesce(p.attempts, 0) AS attempts, p.last_status
FROM files f LEFT JOIN per_file p USING (source_file)
WHERE coalesce(p.successes, 0) = 0
"""

LATEST_RUN_PER_FILE_SQL = """
SELECT source_file, arg_max(run_id, run_id) AS latest_run_id, arg_max(status, run_id) AS status,
       arg_max(run_started_at, run_id) AS run_started_at, arg_max(run_ended_at, run_id) AS run_ended_at,
       arg_max(rows_loaded, run_id) AS rows_loaded, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status = 'success') AS successes,
       COUNT(*) FILTER (WHERE status = 'running' AND run_ended_at IS NULL) AS hanging
FROM load_runs GROUP BY source_file
"""

MERGE_NEW_CATEGORIES_SQL = f"""
SELECT category_id, category_code, main_category, sub_category FROM known_categories
UNION ALL
SELECT category_id, category_code, main_category, sub_category FROM ({DIM_CATEGORY_STRICT_SQL})
WHERE category_id NOT IN (SELECT category_id FROM known_categories)
"""

MERGE_NEW_PRODUCTS_SQL = f"""
SELECT product_id, category_id, brand, base_price FROM known_products
UNION ALL
SELECT product_id, category_id, brand, base_price FROM ({DIM_PRODUCT_STRICT_SQL})
WHERE product_id NOT IN (SELECT product_id FROM known_products)
"""

LOAD_THROUGHPUT_SQL = """
SELECT source_file, COUNT(*) AS loads,
       CAST(SUM(date_diff('second', run_started_at, run_ended_at)) AS BIGINT) AS load_seconds,
       CAST(SUM(rows_loaded) AS BIGINT) AS rows_loaded,
       round(CAST(SUM(rows_loaded) AS DOUBLE)
             / NULLIF(CAST(SUM(date_diff('second', run_started_at, run_ended_at)) AS DOUBLE), 0), 2) AS rows_per_second
FROM load_runs WHERE status = 'success' AND run_ended_at IS NOT NULL GROUP BY source_file
"""
