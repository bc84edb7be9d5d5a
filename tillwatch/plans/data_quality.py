"""Data quality queries for the raw data and its ingestion feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.jobs.gate import quarantine_rows
from tillwatch.operators import integrity, loads, quality
from tillwatch.operators.conforming import conform_dimension
from tillwatch.operators.dedup import get_latest_measures
from tillwatch.operators.reports import compute_totals_per_key
from tillwatch.operators.skew import Transform
from tillwatch.session import materialize
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def _run_check_per_source(
    inputs: InputTables, check: Transform = lambda df: df
) -> DataFrame:
    """Run ``check`` on the history and the new deliveries, and union the results with the table name as ``source``."""
    history_result = check(inputs.fact).select(
        F.lit("fact_daily_sales").alias("source"), "*"
    )
    deliveries_result = check(inputs.deliveries.drop("delivery_date"))
    return history_result.unionByName(
        deliveries_result.withColumn("source", F.lit("fact_sales_increment"))
    )


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine quality gate checks on the history and the deliveries, and report the failure that would stop a run."""
    return _run_check_per_source(
        InputTables(spark, data_dir), quality.build_gate_report
    )


def dq_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact counts of rows, distinct sales and duplicates behind the quality gate's duplicate check."""
    return _run_check_per_source(
        InputTables(spark, data_dir), quality.summarize_duplicates
    )


def dq_strict_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stricter range check, which also fails on zero units or zero sales."""
    return _run_check_per_source(
        InputTables(spark, data_dir), quality.build_positivity_report
    )


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in the history and the deliveries, to show what changed when the quality gate fails."""
    return _run_check_per_source(InputTables(spark, data_dir), quality.profile_columns)


def dq_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split raw sales into accepted and quarantined rows, and return the quarantined rows with their reasons."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return quarantine_rows(
        warehouse,
        _run_check_per_source(inputs),
        inputs.calendar,
        inputs.stores,
        inputs.products,
    )


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product IDs in raw sales that are missing from their dimension table."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        integrity.find_orphan_ids(inputs.fact, inputs.stores, inputs.products)
    )


def dq_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys and the revenue that reports overcount because of them."""
    inputs = InputTables(spark, data_dir)
    clean = get_latest_measures(inputs.fact, "net_sales")
    return cast_decimals_to_double(
        integrity.find_duplicate_dimension_keys(
            clean, inputs.calendar, inputs.stores, inputs.products
        )
    )


def dq_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions and categories with inconsistent case or whitespace, and the revenue attributed to each variant."""
    inputs = InputTables(spark, data_dir)
    clean = get_latest_measures(inputs.fact, "net_sales")
    return cast_decimals_to_double(
        integrity.find_spelling_variants(clean, inputs.stores, inputs.products)
    )


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dashboard section's total with total clean revenue, breaking down the difference by cause."""
    inputs = InputTables(spark, data_dir)
    clean = get_latest_measures(inputs.fact, "net_sales")
    return cast_decimals_to_double(
        integrity.reconcile_section_totals(
            clean, inputs.calendar, inputs.stores, inputs.products
        )
    )


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store reported no sales while the chain was trading."""
    inputs = InputTables(spark, data_dir)
    return integrity.find_reporting_gaps(inputs.fact, inputs.calendar)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's first-arrival lag and how many of its sales miss the next morning's run."""
    return loads.compute_arrival_lags(InputTables(spark, data_dir).fact)


def load_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed, failed and recovered daily loads in the audit log, and drops in extract size."""
    return loads.compute_daily_load_health(InputTables(spark, data_dir).load_log)


def conform_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write conformed store and product dimensions alongside the originals, and return each ID's repair and revenue."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    totals = compute_totals_per_key(get_latest_measures(inputs.fact, "net_sales"))

    def conform_and_write(name: str, dimension: DataFrame, label_col: str) -> DataFrame:
        key = f"{name}_id"
        members = materialize(conform_dimension(dimension, key, label_col, totals[key]))
        warehouse.table(f"dim_{name}_conformed").replace(
            members.select(*dimension.columns)
        )
        member_cols = (
            F.lit(name).alias("dimension"),
            members[key].alias("member_id"),
            members[label_col].alias("label"),
        )
        return members.select(
            *member_cols,
            "listed_rows",
            "repair",
            F.zeroifnull("net_sales").alias("sales"),
        )

    stores = conform_and_write("store", inputs.stores, "region")
    products = conform_and_write("product", inputs.products, "category")
    return cast_decimals_to_double(stores.union(products))
