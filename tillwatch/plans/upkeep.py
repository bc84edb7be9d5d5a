"""Queries for multi-day warehouse operations: deliveries, releases, SQL access, compaction and retention."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, month_start
from tillwatch.functions.money import total, cast_decimals_to_double
from tillwatch.jobs import incremental
from tillwatch.jobs.daily import run_incremental
from tillwatch.jobs.export import read_dashboard, run_export
from tillwatch.jobs.transform import rebuild_clean, rebuild_results
from tillwatch.operators.skew import join_null_safe
from tillwatch.plans.cleaning import create_warehouse_with_clean_history
from tillwatch.schemas import STAR_SCHEMA
from tillwatch.session import create_literal_df, utc_now
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Table, Warehouse

# The revenue column of each table that holds revenue after a full run.
_REVENUE_COLUMNS = {
    "fact_daily_sales": "net_sales",
    "fact_daily_sales_clean": "net_sales",
    "anomaly_results": "daily_sales",
}

# The dashboard's summary metrics and their data types.
_HEADLINES = {
    "raw_count": "long",
    "clean_count": "long",
    "dupes": "long",
    "total_revenue": "double",
    "spike_days": "long",
    "drop_days": "long",
    "spike_impact": "double",
    "drop_impact": "double",
}


def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then each daily delivery; return the quality gate result and dashboard summary after each."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for name, schema in STAR_SCHEMA.items():
        warehouse.table(name).replace(inputs.read(name, schema))
    _transform(warehouse, inputs.calendar)
    run_export(warehouse)

    daily_results = []
    summary_ddl = _read_dashboard_summary(warehouse).schema.toNullable().toDDL()
    for delivery_date, batch in incremental.Arrivals.per_delivery(
        inputs.deliveries
    ).items():
        log_entry = (
            run_incremental(warehouse, batch.rows).orderBy(F.desc("checked_at")).first()
        )
        daily_results.append(
            (
                delivery_date,
                log_entry.failed_check,
                *_read_dashboard_summary(warehouse).first(),
            )
        )
    return create_literal_df(
        spark, daily_results, f"delivery_date date, failed_check string, {summary_ddl}"
    )


def held_delivery_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release valid sales from deliveries that the quality gate quarantined in full, and return the release log."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse_with_clean_history(inputs)
    incremental.validate_and_merge_deliveries(warehouse, inputs.deliveries)
    return cast_decimals_to_double(
        incremental.release_held_deliveries(warehouse).drop("released_at")
    )


def clean_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the clean table after a week of merges; return monthly totals with file counts before and after."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse_with_clean_history(inputs)
    incremental.merge_deliveries(warehouse, inputs.deliveries)
    before_df = _storage_stats_by_month(warehouse.clean).select(
        "month", F.col("files").alias("files_before")
    )
    warehouse.clean.compact()
    after_df = _storage_stats_by_month(warehouse.clean).withColumnRenamed(
        "files", "files_after"
    )

    by_month = warehouse.clean.read().groupBy(month_start("date").alias("month"))
    aggs = (
        F.count("*").alias("row_count"),
        total("net_sales").alias("sales"),
        total("units_sold").alias("units"),
    )
    monthly_df = reduce(
        lambda left, right: join_null_safe(left, right, ["month"]),
        [by_month.agg(*aggs), before_df, after_df],
    )
    metric_columns = (
        "row_count",
        "sales",
        "units",
        "stored_rows",
        "files_before",
        "files_after",
    )
    return cast_decimals_to_double(
        monthly_df.select(month_label("month").alias("month"), *metric_columns)
    )


def reload_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload three times, expire snapshots replaced before the last reload, and report each snapshot's state.

    The metrics come from DataFrames that were opened on each snapshot while it was current.
    """
    inputs, warehouse, snapshots = (
        InputTables(spark, data_dir),
        Warehouse.scratch(spark),
        [],
    )
    extracts = [
        inputs.fact,
        inputs.fact,
        inputs.fact.unionByName(inputs.deliveries.drop("delivery_date")),
    ]
    for run_no, extract_df in enumerate(extracts, start=1):
        last_run_started_at = utc_now()
        warehouse.raw.replace(extract_df)
        _transform(warehouse, inputs.calendar)
        snapshots += [
            (name, run_no, table.folders(), table.read())
            for name, table in warehouse.published().items()
        ]
    warehouse.free_own_copies(replaced_before=last_run_started_at)

    retained_metric_dfs = [
        snapshot_df.agg(
            F.lit(name),
            F.lit(run_no),
            F.count("*"),
            total(_REVENUE_COLUMNS[name]).cast("double"),
        )
        for name, run_no, _, snapshot_df in snapshots
        if run_no >= warehouse.table(name).version_at(last_run_started_at)
    ]
    metrics = {
        row[:2]: row[2:]
        for row in reduce(DataFrame.union, retained_metric_dfs).collect()
    }

    def describe_snapshot(name: str, run_no: int, folders: list[str]) -> tuple:
        table = warehouse.table(name)
        stored_bytes = sum(
            location.size()
            for folder in folders
            if (location := table.location / folder).exists()
        )
        if (name, run_no) not in metrics:
            return name, run_no, "FREED", None, None, stored_bytes
        state = "CURRENT" if run_no == table.version() else "RETAINED"
        return name, run_no, state, *metrics[name, run_no], stored_bytes

    schema = "table_name string, run_no int, state string, row_count bigint, revenue double, stored_bytes bigint"
    return create_literal_df(
        spark,
        [
            describe_snapshot(name, run_no, folders)
            for name, run_no, folders, _ in snapshots
        ],
        schema,
    )


def summarize_published_tables(warehouse: Warehouse) -> DataFrame:
    """Verify a load with SQL by reporting each published table's columns, row count, revenue and anomalous days."""
    warehouse.register_views()

    def build_summary_sql(name: str) -> str:
        revenue_expr = (
            f"coalesce(sum({_REVENUE_COLUMNS[name]}), 0)"
            if name in _REVENUE_COLUMNS
            else "NULL"
        )
        flagged_expr = (
            "count_if(anomaly_type <> 'NORMAL')"
            if name == "anomaly_results"
            else "NULL"
        )
        return f"""SELECT '{name}' AS table_name, '{",".join(warehouse.spark.table(name).columns)}' AS column_names,
            count(*) AS row_count, double({revenue_expr}) AS revenue, bigint({flagged_expr}) AS flagged_days FROM {name}"""

    return warehouse.spark.sql(
        " UNION ALL ".join(map(build_summary_sql, warehouse.published()))
    )


def _transform(warehouse: Warehouse, calendar_df: DataFrame) -> None:
    rebuild_clean(warehouse, warehouse.raw.read())
    rebuild_results(warehouse, calendar_df)


def _read_dashboard_summary(warehouse: Warehouse) -> DataFrame:
    """Return a single-row summary of the dashboard document on disk."""

    def get_numeric_value(section: str, field: str):
        return F.when(
            (F.col("section") == section) & (F.col("field") == field),
            F.col("number_value"),
        )

    return read_dashboard(warehouse.dashboard).agg(
        *(
            F.max(get_numeric_value("summary", name)).cast(data_type).alias(name)
            for name, data_type in _HEADLINES.items()
        ),
        F.count(get_numeric_value("timeline", "sales"))
        .cast("int")
        .alias("timeline_days"),
        total(get_numeric_value("store_data", "sales").cast("decimal(28,2)"))
        .cast("double")
        .alias("store_total"),
        total(get_numeric_value("cat_data", "sales").cast("decimal(28,2)"))
        .cast("double")
        .alias("category_total"),
    )


def _storage_stats_by_month(table: Table) -> DataFrame:
    """Count the active ``files`` and their ``stored_rows`` per month, including superseded rows."""
    stored_df = table.read_folders(table.folders()).select(
        "date", F.input_file_name().alias("file")
    )
    by_month = stored_df.groupBy(month_start("date").alias("month"))
    return by_month.agg(
        F.count("*").alias("stored_rows"), F.count_distinct("file").alias("files")
    )
