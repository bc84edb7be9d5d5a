"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

FACT_COLUMNS = "date, store_id, product_id, units_sold, net_sales, transaction_count, load_timestamp"

ALL_SALES = f"(SELECT {FACT_COLUMNS} FROM fact_daily_sales UNION ALL SELECT {FACT_COLUMNS} FROM fact_sales_increment)"

SALES_BY_SOURCE = f"""(
    SELECT 'fact_daily_sales' AS source, {FACT_COLUMNS} FROM fact_daily_sales
    UNION ALL SELECT 'fact_sales_increment', {FACT_COLUMNS} FROM fact_sales_increment
)"""

HAS_NULL = "(date IS NULL OR store_id IS NULL OR product_id IS NULL OR units_sold IS NULL OR net_sales IS NULL)"
HAS_NEGATIVE = "coalesce(units_sold < 0 OR net_sales < 0, false)"

MONTH = "strftime(date, '%Y-%m')"
SALES = "coalesce(sum(net_sales), 0)::DOUBLE"
UNITS = "coalesce(sum(units_sold), 0)::BIGINT"


def latest(relation: str, extra_keys: str = "") -> str:
    """Build a subquery that deduplicates ``relation``, keeping the latest record per date, store and product.

    ``extra_keys`` adds columns to the deduplication key and must end with a comma if given.
    """
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY {extra_keys} date, store_id, product_id
            ORDER BY load_timestamp DESC NULLS LAST, net_sales DESC NULLS LAST,
                units_sold DESC NULLS LAST, transaction_count DESC NULLS LAST
        ) = 1
    )"""


CLEAN = latest("fact_daily_sales")

CLEAN_IN_CALENDAR = f"(SELECT * FROM {CLEAN} WHERE date IN (SELECT date FROM dim_date))"

STORE_TOTALS = f"""(
    SELECT store_id, date AS sale_date, sum(net_sales) AS daily_sales
    FROM {CLEAN_IN_CALENDAR} WHERE store_id IS NOT NULL GROUP BY ALL HAVING daily_sales IS NOT NULL
)"""


def trailing_window_sql(relation: str, window_spec: str, window_rows: int = 7) -> str:
    """Build a subquery that adds daily sales in cents (``c``) and their rolling sum (``s``) and count (``n``)."""
    return f"""(
        SELECT *, sum(c) OVER frame AS s, count(c) OVER frame AS n
        FROM (SELECT *, (daily_sales * 100)::HUGEINT AS c FROM {relation})
        WINDOW frame AS ({window_spec} ROWS {window_rows - 1} PRECEDING)
    )"""


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build an expression that divides two integers and rounds to the nearest integer, with ties away from zero."""
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs(nullif({denominator}, 0)))"
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))"


def label(threshold_pct: str = "7") -> str:
    return f"""CASE WHEN 100 * (n * c - s) * sign(s) > {threshold_pct} * abs(s) THEN 'SPIKE'
        WHEN 100 * (n * c - s) * sign(s) < -{threshold_pct} * abs(s) THEN 'DROP' ELSE 'NORMAL' END"""


BASELINE = f"({rounded_ratio_sql('s', 'n')}::DECIMAL(30, 0) * 0.01)"
DEVIATION = (
    f"({rounded_ratio_sql('1000000 * (n * c - s)', 's')}::DECIMAL(30, 0) * 0.0001)"
)

SCORES = f"""daily_sales::DOUBLE AS daily_sales, {BASELINE}::DOUBLE AS rolling_7day,
    {DEVIATION}::DOUBLE AS pct_deviation, {label()} AS anomaly_type"""

STORE_FRAMES = trailing_window_sql(
    STORE_TOTALS, "PARTITION BY store_id ORDER BY sale_date"
)


def chain_results_sql(relation: str = "fact_daily_sales", digits: int = 32) -> str:
    """Build a subquery that computes chain-wide daily anomaly scores from the raw sales in ``relation``.

    ``digits`` is the decimal precision of the amounts. The stored ``anomaly_results`` table uses 15.
    """
    daily_totals = f"""(
        SELECT date AS sale_date, weekday, sum(net_sales) AS daily_sales
        FROM {latest(relation)} JOIN dim_date USING (date) GROUP BY ALL
    )"""
    return f"""(
        SELECT sale_date, weekday, daily_sales::DECIMAL({digits}, 2) AS daily_sales,
            {BASELINE}::DECIMAL({digits}, 2) AS rolling_7day,
            try_cast({DEVIATION} AS DECIMAL(8, 4)) AS pct_deviation, {label()} AS anomaly_type
        FROM {trailing_window_sql(daily_totals, "ORDER BY sale_date, weekday NULLS LAST")}
    )"""
