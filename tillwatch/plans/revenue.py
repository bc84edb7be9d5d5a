"""Revenue reports by store, region, category and month."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.jobs import export
from tillwatch.jobs.transform import rebuild_results
from tillwatch.operators import reports, stores
from tillwatch.operators.dedup import get_latest_measures, dedup_and_apply_per_group
from tillwatch.plans.cleaning import create_warehouse_with_clean_history
from tillwatch.schemas import MEASURES
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard document without running the quality gate, and return it flattened to one row per value."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse_with_clean_history(inputs)
    rebuild_results(warehouse, inputs.calendar)
    export.publish_dashboard(warehouse, inputs.fact, inputs.stores, inputs.products)
    return export.read_dashboard(warehouse.dashboard)


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per store, highest revenue first."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        reports.sales_by_store(
            get_latest_measures(inputs.fact, *MEASURES), inputs.stores
        )
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per product category, highest revenue first."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        reports.sales_by_category(
            get_latest_measures(inputs.fact, *MEASURES), inputs.products
        )
    )


def region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region, highest first."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        reports.sales_by_region(
            get_latest_measures(inputs.fact, "net_sales"), inputs.stores
        )
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month in chronological order."""
    return cast_decimals_to_double(
        reports.sales_by_month(
            get_latest_measures(InputTables(spark, data_dir).fact, "net_sales")
        )
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category and the top region by revenue, each with its share of the total."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        reports.find_top_contributors(
            get_latest_measures(inputs.fact, "net_sales"),
            inputs.stores,
            inputs.products,
        )
    )


def sales_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join deduplicated sales to the date, store and product dimensions, and save the wide table for analysts."""
    inputs = InputTables(spark, data_dir)
    enriched = reports.enrich(
        get_latest_measures(inputs.fact, *MEASURES),
        inputs.calendar,
        inputs.stores,
        inputs.products,
    )
    return Warehouse.at(spark, warehouse_dir).table("sales_enriched").replace(enriched)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of revenue, units and distinct stores with sales by month, region and category."""
    inputs = InputTables(spark, data_dir)
    monthly_totals = dedup_and_apply_per_group(
        inputs.fact, ["store_id"], MEASURES, reports.sales_by_series_and_month
    )
    return cast_decimals_to_double(
        reports.cube(monthly_totals, inputs.stores, inputs.products)
    )


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month revenue growth per region, excluding newly opened stores."""
    inputs = InputTables(spark, data_dir)
    deduped = get_latest_measures(inputs.fact, "net_sales", together=["store_id"])
    return cast_decimals_to_double(
        stores.compute_same_store_growth(deduped, inputs.stores)
    )


def store_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics per store and rank stores by revenue within each month."""
    fact = InputTables(spark, data_dir).fact
    monthly_metrics = dedup_and_apply_per_group(
        fact,
        ["store_id"],
        ["net_sales", "transaction_count"],
        stores.compute_monthly_store_metrics,
    )
    return cast_decimals_to_double(stores.rank_stores_by_month(monthly_metrics))
