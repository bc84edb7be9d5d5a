"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, month_start
from tillwatch.functions.money import percent, total
from tillwatch.operators.dedup import sale_key_hash
from tillwatch.operators.dimensions import join_dimension


def estimate_duplicate_rates(fact: DataFrame, sketch_bits: int = 17) -> DataFrame:
    """Estimate the distinct sale count and duplicate rate per month and overall ('ALL').

    The standard error of the count is about ``1.04 / sqrt(2 ** sketch_bits)``, or 0.3% by default.
    """
    monthly = fact.groupBy(month_start("date").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(sale_key_hash(), sketch_bits).alias("sketch"),
    )
    overall = monthly.agg(F.lit("ALL"), total("row_count"), F.hll_union_agg("sketch"))
    row_count = F.col("row_count")
    key_count = F.col("approx_keys")
    return (
        monthly.withColumn("month", month_label("month"))
        .union(overall)
        .select(
            "month",
            "row_count",
            F.least(F.hll_sketch_estimate("sketch"), row_count).alias("approx_keys"),
        )
        .withColumn("approx_duplicate_pct", percent(row_count - key_count, row_count))
    )


def estimate_sale_quantiles(
    clean: DataFrame, products: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per category and month.

    Each estimate is an actual amount with a relative rank error of at most ``1 / accuracy``.
    """
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        clean.net_sales.cast("double"), list(levels.values()), accuracy
    )
    valid_sales = clean.dropna(subset=["date", "net_sales"])
    groups = (
        join_dimension(
            valid_sales, products.select("product_id", "category"), "product_id"
        )
        .groupBy("category", month_start("date").alias("month"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        groups.quantiles[position].alias(name) for position, name in enumerate(levels)
    ]
    return groups.select(
        "category", month_label("month").alias("month"), "row_count", *quantile_columns
    )


def _select_units_sold(clean: DataFrame) -> DataFrame:
    valid_sales = clean.dropna(subset=["date", "product_id"]).filter(
        clean.units_sold > 0
    )
    return valid_sales.withColumn("month", month_start("date"))


def assortment_sketches(
    clean: DataFrame, stores: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the products sold in each region and month."""
    return (
        join_dimension(
            _select_units_sold(clean),
            stores.select("store_id", "region").distinct(),
            "store_id",
        )
        .groupBy("region", "month")
        .agg(F.hll_sketch_agg("product_id", sketch_bits).alias("sketch"))
        .withColumn("month", month_label("month"))
    )


def estimate_assortment_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts per region and month, per region, per month and overall."""
    levels = F.lit(["region_month", "region", "month", "all"])
    sizes = sketches.cube("region", "month").agg(
        levels[F.grouping_id()].alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
    )
    return sizes.select("level", "region", "month", "approx_products")


def find_heavy_hitters(clean: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return the products that account for at least ``1 / share_denominator`` of a month's units.

    The counts are exact: after deduplication, partial sums cost less than a sketch would save. At most
    ``share_denominator`` products can qualify, so each task emits only that many per month.
    """
    # The monthly total row has a null product id and sorts first.
    grouped = _select_units_sold(clean).groupingSets(
        [["month", "product_id"], ["month"]], "month", "product_id"
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("approx_units"), "product_id"
    )
    return (
        grouped.agg(F.sum("units_sold").alias("approx_units"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= share_denominator + 1)
        .withColumn("month_units", F.first("approx_units").over(rank_window))
        .filter(
            F.col("product_id").isNotNull()
            & (F.col("approx_units") * share_denominator >= F.col("month_units"))
        )
        .select(
            month_label("month").alias("month"),
            "product_id",
            "approx_units",
            "month_units",
        )
    )
