"""Product analyses: outliers, stock-outs, rankings, promotions and price effects.

A product has at most one clean row per store and day, so work per ``SERIES_KEY`` is bounded by the
length of the history, regardless of product popularity or store size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label
from tillwatch.functions.money import percent, ratio, to_cents, total
from tillwatch.operators.calendar import filter_to_calendar
from tillwatch.operators.dimensions import join_dimension, get_list_prices
from tillwatch.operators.reports import sales_desc_order, sales_by_series_and_month
from tillwatch.operators.skew import with_running_sums
from tillwatch.schemas import SALE_KEY, SERIES_KEY

# Scales the median absolute deviation of normal data to a standard deviation.
_MAD_SCALE = 0.6745


def find_unit_outliers(
    clean: DataFrame, min_rows: int = 14, max_score: float = 3.5
) -> DataFrame:
    """Find outliers in units sold within each series, using the modified z-score."""
    sales = clean.select(*SALE_KEY, "units_sold").dropna()
    window = Window.partitionBy(*SERIES_KEY)
    deviation = F.col("units_sold") - F.col("median_units")
    return (
        sales.withColumns(
            {
                "median_units": F.median("units_sold").over(window),
                "rows": F.count("*").over(window),
            }
        )
        .filter(F.col("rows") >= min_rows)
        .withColumn("mad", F.median(F.abs(deviation)).over(window))
        .withColumn("score", F.try_divide(_MAD_SCALE * deviation, "mad"))
        .filter(F.abs("score") > max_score)
        .drop("rows")
    )


def find_stockouts(clean: DataFrame, min_days: int = 3) -> DataFrame:
    """Find consecutive zero-unit days and estimate lost sales from the series' mean revenue on selling days."""
    units = F.col("units_sold")
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        clean.dropna(subset=list(SALE_KEY))
        .withColumn(
            "usual_cents",
            F.avg(F.when(units > 0, to_cents(clean.net_sales))).over(unbounded_window),
        )
        .filter(units == 0)
        .withColumn("run", F.date_sub("date", F.row_number().over(date_window)))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days_count"),
            (F.count("*") * F.max("usual_cents") / 100).alias("lost_sales"),
        )
        .filter(F.col("days_count") >= min_days)
        .drop("run")
    )


def best_sellers_per_store(monthly_sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products per store and month, with their revenue share.

    ``monthly_sales`` is the output of ``sales_by_series_and_month``. The monthly total is included as
    a subtotal row that ranks first, so Spark can apply the rank limit in each task before the shuffle.
    Computing the total with a window aggregate would prevent this optimization.
    """
    group_cols = ["store_id", "month"]
    totals = (
        monthly_sales.dropna(subset=[*group_cols, "product_id"])
        .groupingSets(
            [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
        )
        .agg(total("net_sales").alias("sales"), total("units_sold").alias("units"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        totals.product_id.isNotNull(), *sales_desc_order("product_id")
    )
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .select(
            "store_id",
            month_label("month").alias("month"),
            (F.col("place") - 1).alias("product_rank"),
            "product_id",
            "sales",
            "units",
            percent(totals.sales, F.first("sales").over(rank_window)).alias(
                "share_pct"
            ),
        )
        .filter(F.col("product_rank") > 0)
    )


def assign_abc_classes(clean: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    product_sales = (
        clean.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.sum("net_sales").alias("sales"))
    )
    ranked = with_running_sums(
        product_sales.filter(product_sales.sales > 0),
        [],
        sales_desc_order("product_id"),
        rank=F.lit(1),
        sales=F.col("sales"),
    )
    scaled_sales_before = ranked.sales_before * 100
    total_sales = ranked.sales_total
    return ranked.select(
        "product_id",
        "sales",
        (ranked.rank_before + 1).alias("product_rank"),
        percent(ranked.sales_before + ranked.sales, total_sales).alias(
            "cumulative_pct"
        ),
        F.when(scaled_sales_before < total_sales * a_pct, "A")
        .when(scaled_sales_before < total_sales * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_series_discounts(
    clean: DataFrame, products: DataFrame, discount_pct: int = 10
) -> DataFrame:
    """Aggregate discounted sales per store and product, with the baseline units expected from regular sales.

    A sale is discounted if its revenue is more than ``discount_pct`` percent below list value. Series
    without both discounted and regular sales cannot be compared and are excluded.
    """
    units = F.col("units_sold")
    net_sales = F.col("net_sales")
    list_value = units * F.col("price")
    is_discounted = F.col("discounted")
    valid_sales = clean.filter(
        clean.store_id.isNotNull() & (units > 0) & (net_sales > 0)
    )
    series_discounts = (
        join_dimension(valid_sales, get_list_prices(products), "product_id")
        .withColumn("discounted", net_sales * 100 < list_value * (100 - discount_pct))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(is_discounted).alias("promo_rows"),
            F.sum(F.when(is_discounted, units)).alias("promo_units"),
            (F.count_if(is_discounted) * F.avg(F.when(~is_discounted, units))).alias(
                "expected_units"
            ),
            F.sum(F.when(is_discounted, list_value - net_sales)).alias(
                "discount_given"
            ),
        )
    )
    return series_discounts.filter(series_discounts.expected_units > 0)


def compute_discount_lift(series_discounts: DataFrame) -> DataFrame:
    """Sum ``compute_series_discounts`` output per product and add ``lift``, the ratio of promo to expected units."""
    metric_cols = [name for name in series_discounts.columns if name not in SERIES_KEY]
    product_totals = series_discounts.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return product_totals.withColumn(
        "lift", product_totals.promo_units / product_totals.expected_units
    )


def compare_month_on_month(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each series' monthly revenue and units alongside the previous month's; either may be null."""
    valid_sales = filter_to_calendar(
        clean.dropna(subset=[*SERIES_KEY, "net_sales"]).filter(clean.units_sold > 0),
        calendar,
    )
    exploded = sales_by_series_and_month(valid_sales).withColumn(
        "months_ago", F.explode(F.lit([0, 1]))
    )
    is_current = exploded.months_ago == 0
    is_previous = exploded.months_ago == 1
    return exploded.groupBy(
        *SERIES_KEY, F.add_months("month", "months_ago").alias("month")
    ).agg(
        F.max(F.when(is_current, exploded.net_sales)).alias("sales"),
        F.max(F.when(is_current, exploded.units_sold)).alias("units"),
        F.max(F.when(is_previous, exploded.net_sales)).alias("previous_sales"),
        F.max(F.when(is_previous, exploded.units_sold)).alias("previous_units"),
    )


def build_revenue_bridge(comparison: DataFrame) -> DataFrame:
    """Decompose each month's revenue change into additive volume, price, new and lost effects.

    ``comparison`` is the output of ``compare_month_on_month``.
    """
    previous_price = ratio(comparison.previous_sales, comparison.previous_units)
    monthly_effects = comparison.groupBy("month").agg(
        F.sum("sales").alias("sales"),
        F.sum("previous_sales").alias("previous_sales"),
        total((comparison.units - comparison.previous_units) * previous_price).alias(
            "volume_effect"
        ),
        total(comparison.sales - comparison.units * previous_price).alias(
            "price_effect"
        ),
        total(F.when(comparison.previous_sales.isNull(), comparison.sales)).alias(
            "new_effect"
        ),
        total(F.when(comparison.sales.isNull(), -comparison.previous_sales)).alias(
            "lost_effect"
        ),
    )
    return monthly_effects.dropna(subset=["sales", "previous_sales"]).withColumn(
        "month", month_label("month")
    )
