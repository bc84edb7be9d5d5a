"""DuckDB reference SQL for the ``chain`` queries."""

from tillwatch.plans.shared_sql import (
    ALL_SALES,
    CLEAN_IN_CALENDAR,
    chain_results_sql,
    trailing_window_sql,
    label,
    latest,
)

TRANSFORM_AND_DETECT = f"SELECT * FROM {chain_results_sql(digits=15)}"

DAILY_SALES = f"SELECT sale_date, weekday, daily_sales::DOUBLE AS daily_sales FROM {chain_results_sql()}"

TIMELINE = f"""
SELECT sale_date::VARCHAR AS date, weekday, coalesce(daily_sales, 0)::DOUBLE AS sales,
    coalesce(rolling_7day, 0)::DOUBLE AS rolling, coalesce(pct_deviation, 0)::DOUBLE AS dev, anomaly_type AS type
FROM {chain_results_sql()}
"""

ANOMALY_DAYS = f"""
SELECT sale_date, weekday, daily_sales::DOUBLE AS daily_sales, rolling_7day::DOUBLE AS rolling_7day,
    pct_deviation::DOUBLE AS pct_deviation, anomaly_type, (r.daily_sales - r.rolling_7day)::DOUBLE AS impact
FROM {chain_results_sql()} r WHERE anomaly_type <> 'NORMAL'
"""

ANOMALY_IMPACT = f"""
SELECT anomaly_type, count(*) AS days_count, sum(daily_sales - rolling_7day)::DOUBLE AS total_rupees_impact
FROM {chain_results_sql()} WHERE anomaly_type <> 'NORMAL' GROUP BY ALL
"""

ANOMALY_KPIS = f"""
SELECT coalesce(max(days_count) FILTER (anomaly_type = 'SPIKE'), 0) AS spike_days,
    coalesce(max(days_count) FILTER (anomaly_type = 'DROP'), 0) AS drop_days,
    coalesce(max(total_rupees_impact) FILTER (anomaly_type = 'SPIKE'), 0) AS spike_impact,
    coalesce(max(total_rupees_impact) FILTER (anomaly_type = 'DROP'), 0) AS drop_impact
FROM ({ANOMALY_IMPACT})
"""

ANOMALY_BY_WEEKDAY = f"SELECT weekday, anomaly_type, count(*) AS days_count FROM ({ANOMALY_DAYS}) GROUP BY ALL"

ANOMALY_REFRESH = f"""
SELECT b.*, a.anomaly_type AS previous_type
FROM {chain_results_sql(ALL_SALES, digits=15)} b
LEFT JOIN {chain_results_sql()} a ON a.sale_date = b.sale_date AND a.weekday IS NOT DISTINCT FROM b.weekday
"""

ANOMALY_RESTATEMENTS = f"""
WITH visible AS (
    SELECT * FROM (SELECT DISTINCT date AS scored_day FROM dim_date)
    JOIN fact_daily_sales ON load_timestamp <= scored_day + INTERVAL 30 HOUR
), totals AS (
    SELECT scored_day, date AS sale_date, weekday, sum(net_sales) AS daily_sales
    FROM {latest("visible", "scored_day,")} JOIN dim_date USING (date) GROUP BY ALL
), early AS (
    SELECT sale_date, weekday, daily_sales::DOUBLE AS first_sales, {label()} AS first_type
    FROM {trailing_window_sql("totals", "PARTITION BY scored_day ORDER BY sale_date, weekday NULLS LAST")}
    WHERE sale_date = scored_day
)
SELECT r.sale_date, r.weekday, daily_sales::DOUBLE AS daily_sales, anomaly_type, first_sales, first_type,
    first_type IS DISTINCT FROM anomaly_type AS relabelled
FROM {chain_results_sql()} r
LEFT JOIN early ON early.sale_date = r.sale_date AND early.weekday IS NOT DISTINCT FROM r.weekday
"""

ANOMALY_DRIVERS = f"""
WITH sales AS (
    SELECT date, store_id, net_sales, dense_rank() OVER (ORDER BY date) AS sale_no
    FROM {CLEAN_IN_CALENDAR} WHERE net_sales IS NOT NULL
), totals AS (
    SELECT date AS sale_date, sale_no AS day_no, sum(net_sales) AS daily_sales FROM sales GROUP BY ALL
), days AS (
    SELECT *, {label()} AS anomaly_type FROM {trailing_window_sql("totals", "ORDER BY sale_date")}
), stores AS (
    SELECT sale_date, anomaly_type, n, n * c - s AS chain_excess, store_id,
        sum((net_sales * 100)::HUGEINT * (CASE WHEN date = sale_date THEN n ELSE 0 END - 1)) AS excess
    FROM days JOIN sales ON sale_no BETWEEN day_no - 6 AND day_no
    WHERE anomaly_type <> 'NORMAL' AND store_id IS NOT NULL GROUP BY ALL
)
SELECT sale_date, anomaly_type, (row_number() OVER (
        PARTITION BY sale_date ORDER BY CASE anomaly_type WHEN 'SPIKE' THEN -excess ELSE excess END, store_id
    ))::INT AS driver_rank,
    store_id, excess / (100 * n) AS contribution, 100 * excess / chain_excess AS share_pct
FROM stores QUALIFY driver_rank <= 5
"""
