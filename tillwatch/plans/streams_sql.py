"""DuckDB SQL that reproduces the final results of the ``streams`` queries."""

from tillwatch.plans.shared_sql import (
    ALL_SALES,
    CLEAN,
    HAS_NEGATIVE,
    HAS_NULL,
    SALES,
    UNITS,
    chain_results_sql,
    trailing_window_sql,
    label,
    latest,
)

STREAM_INGEST = f"""
SELECT delivery_date, count(*) FILTER (NOT bad) AS accepted_rows, count(*) FILTER (bad) AS rejected_rows,
    coalesce(sum(net_sales) FILTER (NOT bad), 0)::DOUBLE AS accepted_revenue,
    coalesce(sum(net_sales) FILTER (bad), 0)::DOUBLE AS rejected_revenue
FROM (SELECT *, {HAS_NULL} OR {HAS_NEGATIVE} AS bad FROM fact_sales_increment) GROUP BY delivery_date
"""

STREAM_DEDUP_LATEST = f"SELECT * FROM {latest(ALL_SALES)}"

STREAM_DAILY_ANOMALIES = f"SELECT * FROM {chain_results_sql(ALL_SALES, digits=15)}"

STREAM_STORE_ALERTS = f"""
WITH totals AS (
    SELECT store_id, date AS sale_date, sum(net_sales) AS daily_sales FROM {latest(ALL_SALES)}
    WHERE store_id IS NOT NULL AND net_sales IS NOT NULL AND date IN (SELECT date FROM dim_date) GROUP BY ALL
)
SELECT store_id, sale_date, daily_sales::DOUBLE AS daily_sales, s / (100 * n) AS baseline,
    (s - n * c) / (100 * n) AS shortfall
FROM {trailing_window_sql("totals", "PARTITION BY store_id ORDER BY sale_date")} WHERE {label()} = 'DROP'
"""

STREAM_REGION_REVENUE = f"""
SELECT region, date AS sale_date, {SALES} AS sales, {UNITS} AS units
FROM {CLEAN} JOIN dim_store USING (store_id) GROUP BY ALL
"""

STREAM_LOAD_QUALITY = f"""
SELECT date_trunc('hour', load_timestamp) AS window_start, count(*) AS row_count,
    count(*) FILTER {HAS_NULL} AS null_rows, count(*) FILTER ({HAS_NEGATIVE}) AS negative_rows,
    count(*) - count(DISTINCT (date, store_id, product_id)) AS surplus_rows,
    null_rows = 0 AND negative_rows = 0 AND 20 * surplus_rows <= row_count AS passed
FROM {ALL_SALES} WHERE load_timestamp IS NOT NULL GROUP BY window_start
"""

STREAM_UPLOAD_SESSIONS = """
WITH gaps AS (
    SELECT *, load_timestamp > lag(load_timestamp) OVER store + INTERVAL 30 MINUTE AS opens
    FROM fact_daily_sales WHERE store_id IS NOT NULL AND load_timestamp IS NOT NULL
    WINDOW store AS (PARTITION BY store_id ORDER BY load_timestamp)
)
SELECT store_id, min(load_timestamp) AS session_start, max(load_timestamp) AS session_end, count(*) AS row_count,
    min(date) AS oldest_sale, max(date) AS newest_sale
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY load_timestamp) AS number FROM gaps)
GROUP BY store_id, number
"""
