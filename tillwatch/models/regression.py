"""Fixed-effects regression: least-squares slopes with an intercept per group.

Centring within each group removes its intercept, so slopes can be computed from sums without a
design matrix, regardless of the number of groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import to_cents
from tillwatch.operators.dimensions import join_dimension
from tillwatch.schemas import SERIES_KEY


def fit_store_trends(totals: DataFrame, min_days: int = 28) -> DataFrame:
    """Fit each store's linear daily revenue trend, controlling for weekday effects, and report goodness of fit."""
    store_window = Window.partitionBy("store_id")
    weekday_window = Window.partitionBy("store_id", F.weekday("sale_date"))
    epoch_day = F.unix_date("sale_date")
    cents = to_cents(totals.daily_sales)
    x, y = F.col("x"), F.col("y")
    mse = F.avg(F.pow(y - F.col("slope") * x, 2))
    return (
        totals.withColumn("cents", cents)
        .withColumns(
            {
                "x": epoch_day - F.avg(epoch_day).over(weekday_window),
                "y": cents - F.avg(cents).over(weekday_window),
            }
        )
        .withColumn(
            "slope",
            F.try_divide(
                F.sum(x * y).over(store_window), F.sum(x * x).over(store_window)
            ),
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("days_count"),
            (F.max("slope") / 100).alias("trend_per_day"),
            (F.sqrt(mse) / 100).alias("rmse"),
            F.when(F.min("cents") < F.max("cents"), 1 - mse / F.var_pop("cents")).alias(
                "r_squared"
            ),
        )
        .filter(F.col("days_count") >= min_days)
    )


def compute_price_response_stats(clean: DataFrame) -> DataFrame:
    """Compute the centred sums (Sxy, Sxx) for regressing log units on log paid price, per store and product."""
    # Divide integer cents by integer units so that equal prices produce identical doubles.
    unit_price = to_cents(clean.net_sales) / clean.units_sold
    sales = clean.dropna(subset=list(SERIES_KEY)).filter(
        (clean.units_sold > 0) & (clean.net_sales > 0)
    )
    regression_df = sales.withColumns(
        {"price": unit_price, "x": F.ln(unit_price), "y": F.ln("units_sold")}
    )
    has_price_variation = F.min("price") < F.max("price")
    return regression_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.when(has_price_variation, F.regr_sxy("y", "x")).alias("co_variation"),
        F.when(has_price_variation, F.regr_sxx("y", "x")).alias("price_variation"),
    )


def estimate_category_elasticities(
    response_stats: DataFrame, products: DataFrame
) -> DataFrame:
    """Pool ``compute_price_response_stats`` output into one elasticity for each category a product is listed in."""
    return (
        join_dimension(
            response_stats,
            products.select("product_id", "category").distinct(),
            "product_id",
        )
        .groupBy("category")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("pair_count"),
            F.try_divide(F.sum("co_variation"), F.sum("price_variation")).alias(
                "elasticity"
            ),
        )
    )
