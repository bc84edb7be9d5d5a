"""DuckDB SQL equivalents of the ``upkeep`` queries whose results do not depend on file layout."""

from tillwatch.plans.cleaning_sql import (
    DELIVERY_GATE_RESULTS,
    MERGE_EFFECTS,
    MERGE_STATES,
)
from tillwatch.plans.shared_sql import (
    BASELINE,
    FACT_COLUMNS,
    HAS_NEGATIVE,
    HAS_NULL,
    SALES,
    trailing_window_sql,
    label,
    latest,
)

INCREMENTAL_DAILY_RUN = f"""
WITH verdicts AS ({DELIVERY_GATE_RESULTS}), admitted AS (
    SELECT 0 AS since, {FACT_COLUMNS} FROM fact_daily_sales
    UNION ALL SELECT step, {FACT_COLUMNS} FROM fact_sales_increment JOIN verdicts USING (delivery_date)
    WHERE failed_check IS NULL
), raw AS (
    SELECT * FROM (SELECT step FROM verdicts) JOIN admitted ON since <= step
), clean AS {latest("raw", "step,")}, totals AS (
    SELECT step, date, weekday, sum(net_sales) AS daily_sales FROM clean JOIN dim_date USING (date) GROUP BY ALL
), days AS (
    SELECT step, {label()} AS kind, daily_sales - {BASELINE} AS net_sales
    FROM {trailing_window_sql("totals", "PARTITION BY step ORDER BY date, weekday NULLS LAST")}
)
SELECT delivery_date, failed_check,
    (SELECT count(*) FROM raw WHERE step = v.step) AS raw_count,
    (SELECT count(*) FROM clean WHERE step = v.step) AS clean_count,
    (SELECT count(*) FROM raw WHERE step = v.step) - (SELECT count(*) FROM clean WHERE step = v.step) AS dupes,
    (SELECT {SALES} FROM clean WHERE step = v.step) AS total_revenue,
    (SELECT count(*) FROM days WHERE step = v.step AND kind = 'SPIKE') AS spike_days,
    (SELECT count(*) FROM days WHERE step = v.step AND kind = 'DROP') AS drop_days,
    (SELECT {SALES} FROM days WHERE step = v.step AND kind = 'SPIKE') AS spike_impact,
    (SELECT {SALES} FROM days WHERE step = v.step AND kind = 'DROP') AS drop_impact,
    (SELECT count(*)::INT FROM days WHERE step = v.step) AS timeline_days,
    (SELECT {SALES} FROM clean JOIN dim_store USING (store_id) WHERE step = v.step) AS store_total,
    (SELECT {SALES} FROM clean JOIN dim_product USING (product_id) WHERE step = v.step) AS category_total
FROM verdicts v
"""

HELD_DELIVERY_RELEASE = f"""
WITH verdicts AS ({DELIVERY_GATE_RESULTS}), releases AS (
    SELECT delivery_date, row_number() OVER (ORDER BY delivery_date) AS step,
        count(*) FILTER (NOT ({HAS_NULL} OR {HAS_NEGATIVE})) AS released_rows, count(*) - released_rows AS still_held
    FROM fact_sales_increment JOIN verdicts USING (delivery_date) WHERE failed_check IS NOT NULL GROUP BY delivery_date
), admitted AS (
    SELECT 0 AS since, {FACT_COLUMNS} FROM fact_daily_sales
    UNION ALL SELECT coalesce(step, 0), {FACT_COLUMNS}
    FROM fact_sales_increment LEFT JOIN releases USING (delivery_date) WHERE NOT ({HAS_NULL} OR {HAS_NEGATIVE})
), visible AS (
    SELECT * FROM (SELECT 0 AS step UNION ALL SELECT step FROM releases) JOIN admitted ON since <= step
)
SELECT delivery_date, released_rows, still_held, {MERGE_EFFECTS}
FROM releases LEFT JOIN ({MERGE_STATES}) USING (step) GROUP BY ALL
"""
