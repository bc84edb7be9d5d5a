"""DuckDB reference SQL for the ``cleaning`` queries."""

from tillwatch.plans.shared_sql import (
    ALL_SALES,
    CLEAN,
    FACT_COLUMNS,
    MONTH,
    SALES,
    latest,
    rounded_ratio_sql,
)

DEDUP_LATEST = f"SELECT * FROM {CLEAN}"

RECONCILE_RAW_CLEAN = f"""
WITH sides AS (
    SELECT 'RAW' AS source, count(*) AS row_count, (coalesce(sum(net_sales), 0) * 100)::HUGEINT AS cents
    FROM fact_daily_sales
    UNION ALL SELECT 'CLEAN', count(*), (coalesce(sum(net_sales), 0) * 100)::HUGEINT FROM {CLEAN}
)
SELECT a.source, a.row_count, a.cents / 100 AS total_revenue, a.row_count - b.row_count AS dupes,
    {rounded_ratio_sql("10000 * (a.cents - b.cents)", "b.cents")} / 100 AS inflation_pct
FROM sides a JOIN sides b ON b.source = 'CLEAN'
"""

CLEAN_UPSERT = f"SELECT * FROM {latest(ALL_SALES)}"

DELIVERY_GATE_RESULTS = """
    SELECT delivery_date, count(*) AS row_count, row_number() OVER (ORDER BY delivery_date) AS step, CASE
        WHEN count(date) < count(*) THEN 'null_date'
        WHEN count(store_id) < count(*) THEN 'null_store_id'
        WHEN count(product_id) < count(*) THEN 'null_product_id'
        WHEN count(units_sold) < count(*) THEN 'null_units_sold'
        WHEN count(net_sales) < count(*) THEN 'null_net_sales'
        WHEN min(units_sold) < 0 THEN 'min_units_sold'
        WHEN min(net_sales) < 0 THEN 'min_net_sales'
        WHEN 20 * (count(*) - count(DISTINCT (date, store_id, product_id))) > count(*) THEN 'duplicate_rate'
    END AS failed_check
    FROM fact_sales_increment GROUP BY delivery_date
"""

# Deduplicates the raw rows ``visible`` at each ``step`` and adds each row's previous content to detect inserts and updates.
MERGE_STATES = f"""
    SELECT step, net_sales, (units_sold, net_sales, transaction_count, load_timestamp)::VARCHAR AS content,
        lag(content) OVER (PARTITION BY date, store_id, product_id ORDER BY step) AS earlier
    FROM {latest("visible", "step,")}
"""
MERGE_EFFECTS = f"""count(content) - count(earlier) AS inserted, count(*) FILTER (content <> earlier) AS updated,
    count(content) AS clean_count, {SALES} AS clean_revenue"""

GATED_DELIVERY_MERGE = f"""
WITH verdicts AS ({DELIVERY_GATE_RESULTS}), admitted AS (
    SELECT 0 AS since, {FACT_COLUMNS} FROM fact_daily_sales
    UNION ALL SELECT step, {FACT_COLUMNS} FROM fact_sales_increment JOIN verdicts USING (delivery_date)
    WHERE failed_check IS NULL
), visible AS (
    SELECT * FROM (SELECT 0 AS step UNION ALL SELECT step FROM verdicts) JOIN admitted ON since <= step
)
SELECT delivery_date, row_count, failed_check, {MERGE_EFFECTS}
FROM verdicts LEFT JOIN ({MERGE_STATES}) USING (step) GROUP BY ALL
"""

MONTH_BACKFILL = f"""
WITH corrected AS (
    SELECT {FACT_COLUMNS} FROM fact_daily_sales
    UNION ALL SELECT {FACT_COLUMNS} FROM fact_sales_increment WHERE {MONTH} = '2024-03'
), earlier AS (
    SELECT {MONTH} AS month, count(*) AS rows_before, {SALES} AS sales_before FROM {CLEAN} GROUP BY ALL
), later AS (
    SELECT {MONTH} AS month, count(*) AS rows_after, {SALES} AS sales_after FROM {latest("corrected")} GROUP BY ALL
)
SELECT later.month, coalesce(rows_before, 0) AS rows_before, coalesce(sales_before, 0) AS sales_before,
    rows_after, sales_after
FROM later LEFT JOIN earlier ON later.month IS NOT DISTINCT FROM earlier.month
"""

CLEAN_CHANGE_FEED = f"""
SELECT b.date, b.store_id, b.product_id, CASE
        WHEN a.known IS NULL THEN 'INSERT'
        WHEN a.units_sold IS DISTINCT FROM b.units_sold OR a.net_sales IS DISTINCT FROM b.net_sales
            OR a.transaction_count IS DISTINCT FROM b.transaction_count THEN 'UPDATE'
        WHEN a.load_timestamp IS DISTINCT FROM b.load_timestamp THEN 'RESTAMP'
    END AS change_type,
    a.net_sales::DOUBLE AS old_net_sales, b.net_sales::DOUBLE AS new_net_sales,
    (coalesce(b.net_sales, 0) - coalesce(a.net_sales, 0))::DOUBLE AS revenue_change
FROM {latest(ALL_SALES)} b LEFT JOIN (SELECT *, true AS known FROM {CLEAN}) a
    ON a.date IS NOT DISTINCT FROM b.date AND a.store_id IS NOT DISTINCT FROM b.store_id
    AND a.product_id IS NOT DISTINCT FROM b.product_id
WHERE change_type IS NOT NULL
"""

VERSION_HISTORY = f"""
SELECT {FACT_COLUMNS}, (row_number() OVER sale)::INT AS version_no, copies,
    lead(load_timestamp) OVER sale AS valid_to, lead(copies) OVER sale IS NULL AS is_current
FROM (SELECT {FACT_COLUMNS}, count(*) AS copies FROM fact_daily_sales GROUP BY ALL)
WINDOW sale AS (
    PARTITION BY date, store_id, product_id
    ORDER BY load_timestamp NULLS FIRST, net_sales NULLS FIRST, units_sold NULLS FIRST,
        transaction_count NULLS FIRST
)
"""

MONTHLY_SALES_AS_OF = f"""
WITH visible AS (
    SELECT * FROM (SELECT DISTINCT date AS as_of FROM dim_date WHERE dayofmonth(date) = 1)
    JOIN fact_daily_sales ON load_timestamp <= as_of + INTERVAL 6 HOUR
)
SELECT as_of, {MONTH} AS month, count(*) AS clean_count, {SALES} AS sales
FROM {latest("visible", "as_of,")} GROUP BY ALL
"""

DUPLICATE_SOURCES = f"""
WITH raw AS (
    SELECT store_id, count(*) AS raw_rows, count(DISTINCT ({FACT_COLUMNS})) AS versions,
        count(DISTINCT (date, product_id, units_sold, net_sales, transaction_count)) AS contents,
        coalesce(sum(net_sales), 0) AS revenue
    FROM fact_daily_sales GROUP BY store_id
), clean AS (
    SELECT store_id, count(*) AS clean_rows, coalesce(sum(net_sales), 0) AS revenue FROM {CLEAN} GROUP BY ALL
)
SELECT raw.store_id, raw_rows, clean_rows, raw_rows - versions AS exact_copies, versions - contents AS resends,
    contents - clean_rows AS corrections, (raw.revenue - clean.revenue)::DOUBLE AS excess_revenue
FROM raw JOIN clean ON raw.store_id IS NOT DISTINCT FROM clean.store_id
"""
