"""Queries that replay the sales tables through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.schemas import DELIVERIES_SCHEMA, FACT_SCHEMA
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import feed, sales
from tillwatch.streaming.files import read_sales_stream

_HISTORY = "fact_daily_sales"
_INCREMENT = "fact_sales_increment"


def _replay_as_stream(
    inputs: InputTables, *tables: str, schema: StructType = FACT_SCHEMA
) -> DataFrame:
    """Read the files of ``tables`` in place as a single stream, with half of the files per micro-batch."""
    file_count = sum(
        len(inputs.spark.read.schema(schema).parquet(inputs.path(name)).inputFiles())
        for name in tables
    )
    return read_sales_stream(
        inputs.spark,
        inputs.path("{" + ",".join(tables) + "}"),
        schema,
        (file_count + 1) // 2,
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into the raw and rejected tables, and return the totals for each delivery."""
    warehouse = Warehouse.scratch(spark)
    sales.ingest(
        _replay_as_stream(
            InputTables(spark, data_dir), _INCREMENT, schema=DELIVERIES_SCHEMA
        ),
        warehouse,
    ).awaitTermination()
    return cast_decimals_to_double(sales.summarize_ingestion_by_delivery(warehouse))


def stream_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed history and deliveries into the clean table and return its deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    sales.start_clean_upsert_stream(
        _replay_as_stream(InputTables(spark, data_dir), _HISTORY, _INCREMENT), warehouse
    ).awaitTermination()
    return warehouse.clean.read()


def stream_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide daily totals and anomaly labels, updated as sales and corrections stream in."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.calendar.replace(inputs.calendar)
    stream_df = _replay_as_stream(inputs, _HISTORY, _INCREMENT)
    sales.start_clean_upsert_stream(
        stream_df, warehouse, [sales.update_anomaly_results]
    ).awaitTermination()
    return warehouse.anomaly_results.read().drop("run_date")


def stream_store_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store alerts that remain open after late-arriving sales are processed."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.calendar.replace(inputs.calendar)
    sales.start_clean_upsert_stream(
        _replay_as_stream(inputs, _HISTORY, _INCREMENT),
        warehouse,
        [sales.update_store_alerts],
    ).awaitTermination()
    return cast_decimals_to_double(warehouse.table("open_store_alerts").read())


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and units per region, updated as sales stream in."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.stores.replace(inputs.stores)
    sales.start_clean_upsert_stream(
        _replay_as_stream(inputs, _HISTORY), warehouse, [sales.update_region_revenue]
    ).awaitTermination()
    return cast_decimals_to_double(warehouse.table("region_daily_sales").read())


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, negative and duplicate row counts per hour of load time, updated as sales stream in."""
    warehouse = Warehouse.scratch(spark)
    feed.start_hourly_quality_stream(
        _replay_as_stream(InputTables(spark, data_dir), _HISTORY, _INCREMENT), warehouse
    ).awaitTermination()
    return warehouse.table("hourly_load_quality").read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's uploads to reveal backfills and tills that repeatedly resend data."""
    warehouse = Warehouse.scratch(spark)
    feed.start_upload_sessions_stream(
        _replay_as_stream(InputTables(spark, data_dir), _HISTORY), warehouse
    ).awaitTermination()
    return warehouse.table("upload_sessions").read()
