"""DuckDB SQL equivalents of the ``merchandise`` queries."""

from tillwatch.plans.shared_sql import CLEAN, CLEAN_IN_CALENDAR, MONTH, UNITS

_CLEAN_WITH_NON_NULL_KEYS = f"(SELECT * FROM {CLEAN} WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL)"

TOP_PRODUCTS_PER_STORE = f"""
WITH products AS (
    SELECT store_id, {MONTH} AS month, product_id, coalesce(sum(net_sales), 0) AS amount, {UNITS} AS units
    FROM {_CLEAN_WITH_NON_NULL_KEYS} GROUP BY ALL
)
SELECT store_id, month,
    (row_number() OVER (PARTITION BY store_id, month ORDER BY amount DESC, product_id))::INT AS product_rank,
    product_id, amount::DOUBLE AS sales, units,
    100 * amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY store_id, month), 0)::DOUBLE AS share_pct
FROM products QUALIFY product_rank <= 5
"""

PRODUCT_ABC = f"""
WITH products AS (
    SELECT product_id, sum(net_sales) AS amount FROM {CLEAN}
    WHERE product_id IS NOT NULL GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best AS product_rank, sum(amount) OVER best AS held, sum(amount) OVER () AS whole
    FROM products WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS sales, product_rank, 100 * held::DOUBLE / whole::DOUBLE AS cumulative_pct,
    CASE WHEN 100 * (held - amount) < 80 * whole THEN 'A' WHEN 100 * (held - amount) < 95 * whole THEN 'B' ELSE 'C'
    END AS abc_class
FROM ranked
"""

ROBUST_SALE_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(units_sold::DOUBLE) OVER (PARTITION BY store_id, product_id) AS median_units
    FROM {_CLEAN_WITH_NON_NULL_KEYS} WHERE units_sold IS NOT NULL
), spread AS (
    SELECT *, median(abs(units_sold - median_units)) OVER series AS mad FROM centred
    WINDOW series AS (PARTITION BY store_id, product_id) QUALIFY count(*) OVER series >= 14
)
SELECT date, store_id, product_id, units_sold, median_units, mad,
    0.6745 * (units_sold - median_units) / nullif(mad, 0) AS score
FROM spread WHERE abs(score) > 3.5
"""

STOCKOUT_RUNS = f"""
WITH sales AS {_CLEAN_WITH_NON_NULL_KEYS}, empty_days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_id, product_id ORDER BY date))::INT AS run
    FROM sales WHERE units_sold = 0
), usual AS (
    SELECT store_id, product_id, avg(net_sales) AS usual_sales FROM sales WHERE units_sold > 0 GROUP BY ALL
)
SELECT store_id, product_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days_count,
    count(*) * usual_sales AS lost_sales
FROM empty_days LEFT JOIN usual USING (store_id, product_id)
GROUP BY store_id, product_id, run, usual_sales HAVING days_count >= 3
"""

PROMOTION_UPLIFT = f"""
WITH sales AS (
    SELECT *, net_sales < 0.9 * units_sold * price AS discounted
    FROM {CLEAN} JOIN (SELECT product_id, max(price)::DECIMAL(20, 2) AS price FROM dim_product GROUP BY ALL)
        USING (product_id)
    WHERE store_id IS NOT NULL AND units_sold > 0 AND net_sales > 0 AND price > 0
), regular AS (
    SELECT store_id, product_id, avg(units_sold) AS usual_units FROM sales WHERE NOT discounted GROUP BY ALL
)
SELECT product_id, count(*) AS promo_rows, {UNITS} AS promo_units, sum(usual_units) AS expected_units,
    sum(units_sold * price - net_sales)::DOUBLE AS discount_given, promo_units / expected_units AS lift
FROM sales JOIN regular USING (store_id, product_id) WHERE discounted GROUP BY product_id
"""

PRICE_VOLUME_BRIDGE = f"""
WITH now AS (
    SELECT store_id, product_id, date_trunc('month', date)::DATE AS date, sum(net_sales)::DOUBLE AS s, {UNITS} AS u
    FROM {CLEAN_IN_CALENDAR}
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND net_sales IS NOT NULL AND units_sold > 0 GROUP BY ALL
), earlier AS (
    SELECT store_id, product_id, (date + INTERVAL 1 MONTH)::DATE AS date, s AS s0, u AS u0 FROM now
)
SELECT {MONTH} AS month, sum(s) AS sales, sum(s0) AS previous_sales,
    coalesce(sum((u - u0) * s0 / u0), 0) AS volume_effect, coalesce(sum(s - u * s0 / u0), 0) AS price_effect,
    coalesce(sum(s) FILTER (s0 IS NULL), 0) AS new_effect, coalesce(sum(-s0) FILTER (s IS NULL), 0) AS lost_effect
FROM now FULL JOIN earlier USING (store_id, product_id, date)
GROUP BY month HAVING count(s) > 0 AND count(s0) > 0
"""
