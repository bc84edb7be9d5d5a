"""Parquet file streaming source and the ``foreachBatch`` runner shared by the streaming jobs."""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.schemas import FACT_SCHEMA
from tillwatch.session import utc_now
from tillwatch.sources.warehouse import BatchId, Warehouse

# Applies one micro-batch to the warehouse. Spark may replay the same batch after a failure.
Sink = Callable[[DataFrame, BatchId], None]

# How long a long-running stream retains its superseded files. Readers must finish within this period.
RETENTION = timedelta(hours=6)


def read_sales_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = FACT_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that appear under ``path``, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    sink: Sink,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes ``stream`` to ``sink``, resuming from the checkpoint for ``job_name``.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps polling. Without one, it stops
    once the currently available files have been processed.

    Each ``BatchId`` includes the checkpoint's query ID. If the checkpoint is lost, Spark restarts batch
    numbers at zero, and a table that relies on them fails the stream rather than skip new rows.
    """
    checkpoint = warehouse.root / f"_streams/{job_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(
            batch_df,
            BatchId(
                job_name,
                batch_id,
                json.loads((checkpoint / "metadata").read_text())["id"],
            ),
        )
        if trigger_interval:
            warehouse.free_own_copies(replaced_before=utc_now() - RETENTION)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.trigger(**trigger).start()
