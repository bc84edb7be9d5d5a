"""DuckDB SQL equivalents of the ``modelling`` queries that have a closed-form solution."""

from tillwatch.plans.shared_sql import CLEAN, STORE_TOTALS

STORE_TREND_MODEL = f"""
WITH days AS (
    SELECT store_id, sale_date - DATE '2024-01-01' AS day_no, daily_sales::DOUBLE AS sales,
        dayofweek(sale_date) AS weekday_no
    FROM {STORE_TOTALS} QUALIFY count(*) OVER (PARTITION BY store_id) >= 28
), centred AS (
    SELECT *, day_no - avg(day_no) OVER same AS x, sales - avg(sales) OVER same AS y
    FROM days WINDOW same AS (PARTITION BY store_id, weekday_no)
), slopes AS (
    SELECT store_id, sum(x * y) / sum(x * x) AS slope FROM centred GROUP BY ALL
)
SELECT store_id, count(*) AS days_count, slope AS trend_per_day, sqrt(avg((y - slope * x) ** 2)) AS rmse,
    CASE WHEN min(sales) < max(sales) THEN 1 - rmse ** 2 / var_pop(sales) END AS r_squared
FROM centred JOIN slopes USING (store_id) GROUP BY store_id, slope
"""

PRICE_ELASTICITY = f"""
WITH sales AS (
    SELECT category, store_id, product_id, units_sold, (net_sales * 100)::BIGINT / units_sold AS paid
    FROM {CLEAN} JOIN (SELECT DISTINCT product_id, category FROM dim_product) USING (product_id)
    WHERE store_id IS NOT NULL AND units_sold > 0 AND net_sales > 0
), centred AS (
    SELECT *, ln(paid) - avg(ln(paid)) OVER series AS x, ln(units_sold) - avg(ln(units_sold)) OVER series AS y,
        paid > min(paid) OVER series AS varies
    FROM sales WINDOW series AS (PARTITION BY category, store_id, product_id)
)
SELECT category, count(*) AS row_count, count(DISTINCT (store_id, product_id)) AS pair_count,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
"""
