"""Approximate queries that trade a small, known error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import estimates
from tillwatch.operators.dedup import get_latest_measures
from tillwatch.operators.sampling import sample_per_store
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly duplicate rate in a single scan, as an early warning before the exact quality gate."""
    return estimates.estimate_duplicate_rates(InputTables(spark, data_dir).fact)


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per category and month, for setting validation ranges."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_sale_quantiles(
        get_latest_measures(inputs.fact, "net_sales"), inputs.products
    )


def approx_assortment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save cardinality sketches and use them to estimate distinct products sold per region and month, with rollups."""
    inputs = InputTables(spark, data_dir)
    sketches = estimates.assortment_sketches(
        get_latest_measures(inputs.fact, "units_sold"), inputs.stores
    )
    return estimates.estimate_assortment_sizes(
        Warehouse.at(spark, warehouse_dir)
        .table("assortment_sketches")
        .replace(sketches)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: products that account for at least 0.5% of a month's units sold."""
    return estimates.find_heavy_hitters(
        get_latest_measures(InputTables(spark, data_dir).fact, "units_sold")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of each store's deduplicated sales to audit against till records."""
    return sample_per_store(InputTables(spark, data_dir).fact)
