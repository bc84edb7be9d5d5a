"""Queries that build the clean fact table, update it incrementally and track its version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, month_start, is_in_dates
from tillwatch.functions.money import total, cast_decimals_to_double
from tillwatch.jobs import incremental
from tillwatch.jobs.transform import rebuild_clean
from tillwatch.operators import history
from tillwatch.operators.calendar import collect_distinct_dates
from tillwatch.operators.dedup import get_latest_measures, reconcile
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def create_warehouse_with_clean_history(inputs: InputTables) -> Warehouse:
    """Create a scratch warehouse and build its clean table from the sales history."""
    warehouse = Warehouse.scratch(inputs.spark)
    rebuild_clean(warehouse, inputs.fact)
    return warehouse


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table, which holds the most recently loaded version of each sale."""
    return create_warehouse_with_clean_history(
        InputTables(spark, data_dir)
    ).clean.read()


def reconcile_raw_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and revenue before and after deduplication to show how much duplicates inflate revenue."""
    fact = InputTables(spark, data_dir).fact
    return cast_decimals_to_double(
        reconcile(fact, get_latest_measures(fact, "net_sales"))
    )


def clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily delivery into the clean table in order and return the resulting table."""
    inputs = InputTables(spark, data_dir)
    return incremental.merge_deliveries(
        create_warehouse_with_clean_history(inputs), inputs.deliveries
    )


def gated_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only valid deliveries and return a log of each delivery's failed check or insert and update counts."""
    inputs = InputTables(spark, data_dir)
    delivery_log = incremental.validate_and_merge_deliveries(
        create_warehouse_with_clean_history(inputs), inputs.deliveries
    )
    return cast_decimals_to_double(delivery_log.drop("checked_at"))


def month_backfill(
    spark: SparkSession, data_dir: str, month: str = "2024-03"
) -> DataFrame:
    """Backfill ``month`` with late corrections and return each month's clean row count and revenue before and after."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse_with_clean_history(inputs)
    before = warehouse.clean.read()
    incremental.backfill_month(
        warehouse,
        inputs.fact.unionByName(inputs.deliveries.drop("delivery_date")),
        month,
    )
    after = warehouse.clean.read()

    snapshots = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    monthly_totals = snapshots.groupBy(month_start("date").alias("month")).agg(
        F.count_if(~snapshots.is_after).alias("rows_before"),
        total(F.when(~snapshots.is_after, snapshots.net_sales)).alias("sales_before"),
        F.count_if(snapshots.is_after).alias("rows_after"),
        total(F.when(snapshots.is_after, snapshots.net_sales)).alias("sales_after"),
    )
    return cast_decimals_to_double(
        monthly_totals.withColumn("month", month_label("month"))
    )


def clean_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales inserted or updated by the new deliveries, for consumers of the clean table."""
    inputs = InputTables(spark, data_dir)
    affected_sales = inputs.fact.filter(
        is_in_dates(inputs.fact.date, collect_distinct_dates(inputs.deliveries))
    )
    return cast_decimals_to_double(
        history.build_change_feed(affected_sales, inputs.deliveries)
    )


def version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return every sale's version history, with the validity period of each version (SCD Type 2)."""
    versions = history.sale_versions(InputTables(spark, data_dir).fact)
    return Warehouse.at(spark, warehouse_dir).table("sale_versions").replace(versions)


def monthly_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as of each month's first run, to trace later restatements."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        history.monthly_sales_at_month_starts(inputs.fact, inputs.calendar)
    )


def duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's duplicates by type (exact copy, resend or correction) and sum the excess revenue."""
    return history.classify_duplicates(InputTables(spark, data_dir).fact)
