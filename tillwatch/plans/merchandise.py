"""Product queries: rankings, outliers, stock-outs, promotions and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.operators import products
from tillwatch.operators.dedup import get_latest_measures, dedup_and_apply_per_group
from tillwatch.operators.reports import sales_by_series_and_month
from tillwatch.operators.skew import Transform
from tillwatch.schemas import MEASURES, SERIES_KEY
from tillwatch.sources.inputs import InputTables


def _apply_per_series(inputs: InputTables, transform: Transform) -> DataFrame:
    return dedup_and_apply_per_group(inputs.fact, SERIES_KEY, MEASURES, transform)


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each store and month."""
    fact = InputTables(spark, data_dir).fact
    top_products = dedup_and_apply_per_group(
        fact,
        ["store_id"],
        MEASURES,
        lambda deduped: products.best_sellers_per_store(
            sales_by_series_and_month(deduped)
        ),
    )
    return cast_decimals_to_double(top_products)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    deduped = get_latest_measures(
        InputTables(spark, data_dir).fact, "net_sales", together=["product_id"]
    )
    return cast_decimals_to_double(products.assign_abc_classes(deduped))


def robust_sale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in units sold within each store-product series, such as bulk orders and data entry errors."""
    return _apply_per_series(InputTables(spark, data_dir), products.find_unit_outliers)


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely stock-outs (consecutive days with zero units sold) and estimate the lost revenue."""
    return _apply_per_series(InputTables(spark, data_dir), products.find_stockouts)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's total discount and the resulting uplift in units sold."""
    inputs = InputTables(spark, data_dir)
    series_discounts = _apply_per_series(
        inputs,
        lambda deduped: products.compute_series_discounts(deduped, inputs.products),
    )
    return cast_decimals_to_double(products.compute_discount_lift(series_discounts))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-on-month revenue change into price, volume, new-product and lost-product effects."""
    inputs = InputTables(spark, data_dir)
    monthly_changes = _apply_per_series(
        inputs,
        lambda deduped: products.compare_month_on_month(deduped, inputs.calendar),
    )
    return cast_decimals_to_double(products.build_revenue_bridge(monthly_changes))
