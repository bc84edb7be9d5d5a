"""DuckDB SQL equivalents of the ``revenue`` queries."""

from tillwatch.plans.chain_sql import ANOMALY_KPIS, TIMELINE
from tillwatch.plans.shared_sql import CLEAN, MONTH, SALES, UNITS

STORE_PERFORMANCE = f"""
SELECT store_id, store_name AS name, region, city, {SALES} AS sales, {UNITS} AS units
FROM {CLEAN} JOIN dim_store USING (store_id) GROUP BY ALL
"""

CATEGORY_SALES = f"""
SELECT category AS cat, {SALES} AS sales, {UNITS} AS units
FROM {CLEAN} JOIN dim_product USING (product_id) GROUP BY ALL
"""

REGION_SALES = f"SELECT region, {SALES} AS sales FROM {CLEAN} JOIN dim_store USING (store_id) GROUP BY ALL"

MONTHLY_SALES = f"SELECT {MONTH} AS month, {SALES} AS sales FROM {CLEAN} GROUP BY ALL"


def _unpivot_section_sql(
    section: str, order_by: str | None, text_columns: str, numeric_columns: str
) -> str:
    position = f"row_number() OVER (ORDER BY {order_by})" if order_by else "0"
    fields = [(column, f"{column}, NULL::DOUBLE") for column in text_columns.split()]
    fields += [
        (column, f"NULL::VARCHAR, {column}::DOUBLE")
        for column in numeric_columns.split()
    ]
    return " UNION ALL ".join(
        f"SELECT '{section}', ({position})::INT, '{column}', {value_exprs} FROM {section}"
        for column, value_exprs in fields
    )


DASHBOARD_EXPORT = f"""
WITH timeline AS ({TIMELINE}), store_data AS ({STORE_PERFORMANCE}), cat_data AS ({CATEGORY_SALES}),
region_data AS ({REGION_SALES}), monthly_data AS ({MONTHLY_SALES}), summary AS (
    SELECT *, raw_count - clean_count AS dupes FROM (
        SELECT *, (SELECT count(*) FROM fact_daily_sales) AS raw_count,
            (SELECT count(*) FROM {CLEAN}) AS clean_count, (SELECT {SALES} FROM {CLEAN}) AS total_revenue
        FROM ({ANOMALY_KPIS})
    )
)
SELECT * FROM (
    {_unpivot_section_sql("summary", None, "", "raw_count clean_count dupes total_revenue")}
    UNION ALL {_unpivot_section_sql("summary", None, "", "spike_days drop_days spike_impact drop_impact")}
    UNION ALL {_unpivot_section_sql("timeline", "date, weekday", "date weekday type", "sales rolling dev")}
    UNION ALL {_unpivot_section_sql("store_data", "sales DESC, store_id, name, region, city", "name region city", "store_id")}
    UNION ALL {_unpivot_section_sql("store_data", "sales DESC, store_id, name, region, city", "", "sales units")}
    UNION ALL {_unpivot_section_sql("cat_data", "sales DESC, cat", "cat", "sales units")}
    UNION ALL {_unpivot_section_sql("region_data", "sales DESC, region", "region", "sales")}
    UNION ALL {_unpivot_section_sql("monthly_data", "month", "month", "sales")}
) AS leaves (section, position, field, text_value, number_value)
"""

TOP_CONTRIBUTORS = f"""
SELECT *, 100 * sales / (SELECT nullif({SALES}, 0) FROM {CLEAN}) AS share_pct FROM (
    (SELECT 'category' AS dimension, cat AS name, sales FROM ({CATEGORY_SALES}) ORDER BY sales DESC, cat LIMIT 1)
    UNION ALL (SELECT 'region', region, sales FROM ({REGION_SALES}) ORDER BY sales DESC, region LIMIT 1)
)
"""

SALES_ENRICHED = f"""
SELECT date, store_id, product_id, units_sold, net_sales, {MONTH} AS month, weekday, store_name, region, city,
    category, price
FROM {CLEAN} JOIN dim_date USING (date) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
"""

REVENUE_CUBE = f"""
SELECT grouping(month, region, category)::INT AS rolled_up, month, region, category, {SALES} AS sales,
    {UNITS} AS units, count(DISTINCT store_id) AS stores
FROM (SELECT *, {MONTH} AS month FROM {CLEAN}) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
GROUP BY CUBE (month, region, category) HAVING count(*) > 0
"""

SAME_STORE_GROWTH = f"""
WITH months AS (
    SELECT store_id, date_trunc('month', date)::DATE AS date, sum(net_sales) AS sales
    FROM {CLEAN} WHERE net_sales IS NOT NULL GROUP BY ALL
), comparable AS (
    SELECT DISTINCT region, b.store_id, b.date, b.sales AS now, a.sales AS earlier
    FROM months b JOIN months a ON a.store_id = b.store_id AND a.date = b.date - INTERVAL 1 MONTH
    JOIN dim_store s ON s.store_id = b.store_id AND s.store_open_date < a.date
)
SELECT region, {MONTH} AS month, count(*) AS stores, sum(now)::DOUBLE AS sales,
    sum(earlier)::DOUBLE AS previous_sales,
    100 * sum(now - earlier)::DOUBLE / nullif(sum(earlier), 0)::DOUBLE AS growth_pct
FROM comparable GROUP BY ALL
"""

STORE_MONTHLY_SCORECARD = f"""
WITH months AS (
    SELECT store_id, date_trunc('month', date)::DATE AS first_day, {SALES} AS sales,
        coalesce(sum(transaction_count), 0)::BIGINT AS transactions, count(DISTINCT date) AS trading_days,
        (sum(net_sales) FILTER (transaction_count IS NOT NULL))::DOUBLE
            / nullif(sum(transaction_count) FILTER (net_sales IS NOT NULL), 0) AS sales_per_transaction
    FROM {CLEAN} WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY first_day ORDER BY sales DESC) AS sales_rank FROM months
)
SELECT b.store_id, strftime(b.first_day, '%Y-%m') AS month, b.sales, b.transactions, b.trading_days,
    b.sales_per_transaction, b.sales_rank, a.sales_rank - b.sales_rank AS rank_gain
FROM ranked b LEFT JOIN ranked a ON a.store_id = b.store_id AND a.first_day = b.first_day - INTERVAL 1 MONTH
"""
