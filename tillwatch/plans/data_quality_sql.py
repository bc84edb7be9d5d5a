"""DuckDB SQL equivalents of the ``data_quality`` queries."""

from tillwatch.plans.shared_sql import (
    CLEAN,
    HAS_NEGATIVE,
    HAS_NULL,
    SALES,
    SALES_BY_SOURCE,
)
from tillwatch.schemas import FACT_COLUMNS, MEASURES, REQUIRED_COLUMNS

_SOURCES = ("fact_daily_sales", "fact_sales_increment")
_DUPLICATE_COUNT = "(count(*) - count(DISTINCT (date, store_id, product_id)))"


def gate_checks_sql(relation: str) -> str:
    """Build a subquery that runs the nine data quality checks on the raw sales in ``relation``."""
    checks = [
        ("row_count", "count(*)", ">= 1000"),
        *(
            (f"null_{column}", f"count(*) - count({column})", "= 0")
            for column in REQUIRED_COLUMNS
        ),
        *((f"min_{column}", f"min({column})", ">= 0") for column in MEASURES),
        ("duplicate_rate", f"100 * {_DUPLICATE_COUNT} / nullif(count(*), 0)", "<= 5"),
    ]
    results_sql = " UNION ALL ".join(
        f"""SELECT {check_no} AS check_no, '{check_name}' AS check_name, ({metric})::DOUBLE AS observed,
            coalesce({metric} {condition}, false) AS passed FROM {relation}"""
        for check_no, (check_name, metric, condition) in enumerate(checks, start=1)
    )
    return f"""(
        SELECT *, NOT passed AND count(*) FILTER (NOT passed) OVER (ORDER BY check_no) = 1 AS stops_run
        FROM ({results_sql})
    )"""


DQ_GATE = " UNION ALL ".join(
    f"SELECT '{source}' AS source, * FROM {gate_checks_sql(source)}"
    for source in _SOURCES
)

DQ_DUPLICATE_RATE = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, count(*) AS row_count, count(*) - {_DUPLICATE_COUNT} AS key_count,
        {_DUPLICATE_COUNT} AS surplus_rows, 100 * {_DUPLICATE_COUNT} / nullif(count(*), 0) AS duplicate_pct FROM {source}"""
    for source in _SOURCES
)

DQ_STRICT_POSITIVE = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{column}' AS column_name, count(*) FILTER ({column} = 0) AS zero_rows,
        count(*) FILTER ({column} < 0) AS negative_rows, count(*) - count({column}) AS null_rows,
        min({column})::DOUBLE AS minimum, coalesce(min({column}) > 0, false) AS passed FROM {source}"""
    for source in _SOURCES
    for column in MEASURES
)


def _extreme_as_text_sql(column: str, agg_func: str) -> str:
    agg_expr = f"{agg_func}({column})"
    return (
        f"strftime({agg_expr}, '%Y-%m-%d %H:%M:%S')"
        if column == "load_timestamp"
        else f"{agg_expr}::VARCHAR"
    )


FACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {_extreme_as_text_sql(column, "min")} AS min_value, {_extreme_as_text_sql(column, "max")} AS max_value FROM {source}"""
    for source in _SOURCES
    for column in FACT_COLUMNS
)

DQ_QUARANTINE = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN {HAS_NULL} THEN 'NULL_VALUE'
        WHEN {HAS_NEGATIVE} THEN 'NEGATIVE_VALUE'
        WHEN NOT EXISTS (FROM dim_store d WHERE d.store_id = f.store_id) THEN 'UNKNOWN_STORE'
        WHEN NOT EXISTS (FROM dim_product d WHERE d.product_id = f.product_id) THEN 'UNKNOWN_PRODUCT'
        WHEN NOT EXISTS (FROM dim_date d WHERE d.date = f.date) THEN 'UNKNOWN_DATE'
    END AS reason
    FROM {SALES_BY_SOURCE} f
) WHERE reason IS NOT NULL
"""

DQ_REFERENTIAL = " UNION ALL ".join(
    f"""SELECT '{dim}' AS dimension, {dim}_id AS missing_id, count(*) AS row_count, {SALES} AS revenue,
        min(date) AS first_date, max(date) AS last_date
    FROM fact_daily_sales ANTI JOIN dim_{dim} USING ({dim}_id) GROUP BY {dim}_id"""
    for dim in ("store", "product")
)

DQ_DIMENSION_KEYS = " UNION ALL ".join(
    f"""SELECT '{dim}' AS dimension, d.{key}::VARCHAR AS key_value, copies, variants,
        count(f.{key}) AS clean_rows, (copies - 1) * {SALES} AS extra_revenue
    FROM (SELECT {key}, count(*) AS copies, count(DISTINCT dim_{dim}) AS variants FROM dim_{dim} GROUP BY {key}) d
    LEFT JOIN {CLEAN} f ON f.{key} = d.{key}
    WHERE d.{key} IS NOT NULL AND copies > 1 GROUP BY d.{key}, copies, variants"""
    for dim, key in (("date", "date"), ("store", "store_id"), ("product", "product_id"))
)

DQ_SPELLING_VARIANTS = " UNION ALL ".join(
    f"""SELECT '{attribute}' AS attribute, {attribute} AS spelling,
        first({attribute}) OVER (PARTITION BY lower(trim({attribute}, ' ')) ORDER BY count(*) DESC, {attribute})
            AS usual_spelling,
        count(*) AS listings, {SALES} AS sales
    FROM dim_{dim}
    LEFT JOIN (SELECT {dim}_id, sum(net_sales) AS net_sales FROM {CLEAN} GROUP BY ALL) USING ({dim}_id)
    GROUP BY {attribute} QUALIFY spelling <> usual_spelling"""
    for dim, attribute in (("store", "region"), ("product", "category"))
)

_SECTION_MATCHES = {
    "timeline": "SELECT count(*) FROM dim_date d WHERE d.date = f.date",
    "store_data": "SELECT count(*) FROM dim_store d WHERE d.store_id = f.store_id",
    "region_data": "SELECT count(*) FROM dim_store d WHERE d.store_id = f.store_id",
    "cat_data": "SELECT count(*) FROM dim_product d WHERE d.product_id = f.product_id",
    "monthly_data": "SELECT 1",
}

REPORT_TOTALS_CHECK = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, {SALES} AS clean_revenue, count(*) FILTER (hits = 0) AS dropped_rows,
        coalesce(sum(net_sales) FILTER (hits = 0), 0)::DOUBLE AS dropped_revenue,
        coalesce(sum(net_sales * (hits - 1)) FILTER (hits > 0), 0)::DOUBLE AS repeated_revenue,
        coalesce(sum(net_sales * hits), 0)::DOUBLE AS report_revenue
    FROM (SELECT net_sales, ({match_count_sql}) AS hits FROM {CLEAN} f)"""
    for section, match_count_sql in _SECTION_MATCHES.items()
)

MISSING_STORE_DAYS = """
WITH trading AS (
    SELECT DISTINCT date FROM fact_daily_sales WHERE date IN (SELECT date FROM dim_date)
), reports AS (
    SELECT DISTINCT store_id, date, true AS reported FROM fact_daily_sales JOIN trading USING (date)
    WHERE store_id IS NOT NULL
), grid AS (
    SELECT store_id, date
    FROM (SELECT store_id, min(date) AS opened FROM reports GROUP BY ALL) JOIN trading ON date >= opened
), days AS (
    SELECT *, count(reported) OVER (PARTITION BY store_id ORDER BY date) AS stretch
    FROM grid LEFT JOIN reports USING (store_id, date)
)
SELECT store_id, min(date) AS first_missing, max(date) AS last_missing, count(*) AS days_missing,
    max(date) = (SELECT max(date) FROM trading) AS still_silent
FROM days WHERE reported IS NULL GROUP BY store_id, stretch
"""

LOAD_LATENESS = """
WITH sales AS (
    SELECT store_id, date_diff('second', (date + 1)::TIMESTAMP, date_trunc('second', min(load_timestamp))) AS delay
    FROM fact_daily_sales WHERE date IS NOT NULL AND store_id IS NOT NULL AND load_timestamp IS NOT NULL
    GROUP BY date, store_id, product_id
)
SELECT store_id, count(*) AS sale_count, count(*) FILTER (delay > 21600) AS late_count,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_lag,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_lag, max(delay) AS max_lag
FROM sales GROUP BY store_id
"""

LOAD_LOG_HEALTH = """
WITH days AS (
    SELECT unnest(generate_series(min(load_timestamp)::DATE, max(load_timestamp)::DATE, INTERVAL 1 DAY))::DATE
        AS run_date
    FROM data_load_log
), figures AS (
    SELECT run_date, count(*) FILTER (load_status = 'SUCCESS') AS successes,
        count(*) FILTER (load_status <> 'SUCCESS') AS failures,
        last(row_count ORDER BY load_timestamp, row_count)
            FILTER (load_status = 'SUCCESS' AND table_name = 'fact_daily_sales') AS fact_rows
    FROM days LEFT JOIN data_load_log ON load_timestamp::DATE = run_date GROUP BY run_date
)
SELECT *, CASE
        WHEN successes + failures = 0 THEN 'MISSED' WHEN fact_rows IS NULL THEN 'FAILED'
        WHEN failures > 0 THEN 'RECOVERED' ELSE 'OK'
    END AS status,
    coalesce(fact_rows < lag(fact_rows IGNORE NULLS) OVER (ORDER BY run_date), false) AS shrank
FROM figures
"""

CONFORM_DIMENSIONS = " UNION ALL ".join(
    f"""(WITH usual AS (
        SELECT {attribute}, first({attribute}) OVER (PARTITION BY lower(trim({attribute}, ' ')) ORDER BY count(*) DESC, {attribute})
            AS label
        FROM dim_{dim} GROUP BY {attribute}
    ), listed AS (
        SELECT {dim}_id AS member_id, label, sum(count(*)) OVER (PARTITION BY member_id) AS listings,
            bool_or(label <> {attribute}) AS respelled
        FROM dim_{dim} LEFT JOIN usual USING ({attribute}) GROUP BY member_id, label
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(label) DESC, label) = 1
    ), sold AS (SELECT {dim}_id AS member_id, {SALES} AS sales FROM {CLEAN} GROUP BY ALL)
    SELECT '{dim}' AS dimension, member_id, label, coalesce(listings, 0)::BIGINT AS listed_rows, CASE
            WHEN listings IS NULL THEN 'ADDED' WHEN listings > 1 THEN 'MERGED'
            WHEN respelled THEN 'RESPELLED' ELSE 'NONE'
        END AS repair, coalesce(sales, 0) AS sales
    FROM listed FULL JOIN sold USING (member_id) WHERE member_id IS NOT NULL)"""
    for dim, attribute in (("store", "region"), ("product", "category"))
)
