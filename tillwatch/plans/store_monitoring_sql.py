"""DuckDB SQL equivalents of the ``store_monitoring`` queries."""

from tillwatch.plans.shared_sql import (
    CLEAN_IN_CALENDAR,
    DEVIATION,
    SCORES,
    STORE_FRAMES,
    STORE_TOTALS,
    trailing_window_sql,
    label,
)

_BY_STORE = "PARTITION BY store_id ORDER BY sale_date"

STORE_ANOMALIES = f"SELECT store_id, sale_date, {SCORES} FROM {STORE_FRAMES}"

REGION_CATEGORY_ANOMALIES = f"""
WITH totals AS (
    SELECT region, category, date AS sale_date, sum(net_sales) AS daily_sales
    FROM {CLEAN_IN_CALENDAR} JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
    WHERE net_sales IS NOT NULL GROUP BY ALL
)
SELECT region, category, sale_date, {SCORES}
FROM {trailing_window_sql("totals", "PARTITION BY region, category ORDER BY sale_date")}
"""

STORE_PRODUCT_ANOMALIES = f"""
WITH sales AS (
    SELECT store_id, product_id, date AS sale_date, net_sales AS daily_sales FROM {CLEAN_IN_CALENDAR}
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND net_sales IS NOT NULL
)
SELECT store_id, product_id, sale_date, {SCORES}
FROM {trailing_window_sql("sales", "PARTITION BY store_id, product_id ORDER BY sale_date")} WHERE anomaly_type <> 'NORMAL'
"""

ZERO_FILLED_ANOMALIES = f"""
WITH totals AS {STORE_TOTALS}, grid AS (
    SELECT DISTINCT store_id, date AS sale_date
    FROM (SELECT store_id, min(sale_date) AS opened, max(sale_date) AS closed FROM totals GROUP BY ALL)
    JOIN dim_date ON date BETWEEN opened AND closed
), complete AS (
    SELECT store_id, sale_date, totals.daily_sales IS NULL AS filled, coalesce(totals.daily_sales, 0) AS daily_sales
    FROM grid LEFT JOIN totals USING (store_id, sale_date)
)
SELECT store_id, sale_date, filled, {SCORES} FROM {trailing_window_sql("complete", _BY_STORE)}
"""

SAME_WEEKDAY_ANOMALIES = f"""
WITH totals AS (SELECT *, (daily_sales * 100)::HUGEINT AS c FROM {STORE_TOTALS}), frames AS (
    SELECT a.store_id, a.sale_date, a.daily_sales, a.c, sum(b.c) AS s, count(b.c) AS n
    FROM totals a LEFT JOIN totals b ON a.store_id = b.store_id AND a.sale_date - b.sale_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT store_id, sale_date, daily_sales::DOUBLE AS daily_sales, n::INT AS weeks_used, s / (100 * n) AS baseline,
    {DEVIATION}::DOUBLE AS pct_deviation, {label()} AS anomaly_type
FROM frames
"""

SMOOTHED_BASELINE_ANOMALIES = f"""
WITH RECURSIVE totals AS MATERIALIZED (
    SELECT store_id, sale_date, daily_sales::DOUBLE AS daily_sales, row_number() OVER ({_BY_STORE}) AS step
    FROM {STORE_TOTALS} WHERE daily_sales > 0
), smoothed AS (
    SELECT store_id, step, daily_sales AS baseline FROM totals WHERE step = 1
    UNION ALL
    SELECT store_id, step + 1,
        0.75 * baseline + 0.25 * least(greatest(daily_sales, 0.93 * baseline), 1.07 * baseline)
    FROM smoothed JOIN totals USING (store_id, step)
)
SELECT store_id, sale_date, daily_sales, baseline, CASE
        WHEN daily_sales > 1.07 * baseline THEN 'SPIKE' WHEN daily_sales < 0.93 * baseline THEN 'DROP' ELSE 'NORMAL'
    END AS anomaly_type
FROM smoothed JOIN totals USING (store_id, step)
"""

ANOMALY_EPISODES = f"""
WITH days AS (SELECT *, {label()} AS anomaly_type FROM {STORE_FRAMES}), breaks AS (
    SELECT *, lag(anomaly_type) OVER store <> anomaly_type OR lag(sale_date) OVER store <> sale_date - 1 AS opens
    FROM days WINDOW store AS ({_BY_STORE})
)
SELECT store_id, min(sale_date) AS start_date, max(sale_date) AS end_date, anomaly_type, count(*) AS days_count,
    sum((n * c - s) / (100 * n)) AS impact
FROM (SELECT *, count(*) FILTER (opens) OVER ({_BY_STORE}) AS episode FROM breaks)
WHERE anomaly_type <> 'NORMAL' GROUP BY store_id, anomaly_type, episode
"""

THRESHOLD_SWEEP = f"""
WITH totals AS {STORE_TOTALS}, frames AS (
    SELECT 7 AS window_rows, * FROM {trailing_window_sql("totals", _BY_STORE, 7)}
    UNION ALL SELECT 14, * FROM {trailing_window_sql("totals", _BY_STORE, 14)}
    UNION ALL SELECT 28, * FROM {trailing_window_sql("totals", _BY_STORE, 28)}
), rules AS (
    SELECT window_rows, unnest([5, 7, 10, 15, 20]) AS threshold_pct FROM (SELECT unnest([7, 14, 28]) AS window_rows)
), verdicts AS (
    SELECT store_id, date AS sale_date, bool_or(cause <> 'NONE') AS incident FROM store_day_reviews GROUP BY ALL
), outcomes AS (
    SELECT window_rows, threshold_pct, incident, {label("threshold_pct")} AS kind
    FROM rules LEFT JOIN frames USING (window_rows) LEFT JOIN verdicts USING (store_id, sale_date)
)
SELECT window_rows, threshold_pct, count(*) FILTER (kind = 'SPIKE') AS spike_days,
    count(*) FILTER (kind = 'DROP') AS drop_days, count(*) FILTER (incident AND kind <> 'NORMAL') AS caught,
    count(*) FILTER (incident AND kind = 'NORMAL') AS missed,
    count(*) FILTER (NOT incident AND kind <> 'NORMAL') AS false_alarms
FROM outcomes GROUP BY ALL
"""

STORE_DASHBOARDS = f"""
SELECT store_id, sum(daily_sales)::DOUBLE AS total_revenue, count(*) FILTER (kind = 'SPIKE') AS spike_days,
    count(*) FILTER (kind = 'DROP') AS drop_days, count(*)::INT AS timeline_days,
    max(sale_date)::VARCHAR AS last_date, arg_max(daily_sales, sale_date)::DOUBLE AS last_sales,
    arg_max(kind, sale_date) AS last_type
FROM (SELECT *, {label()} AS kind FROM {STORE_FRAMES}) GROUP BY store_id
"""
