"""Streaming jobs that incrementally update the sales tables and their derived tables.

A correction may arrive weeks late and must still be applied, so no watermark could safely expire state.
State is therefore kept in warehouse tables, from which each batch reads only the affected dates.

Spark replays interrupted batches, so each sink is idempotent: it either recomputes whole days
from the clean table or tags its write with the batch number.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import date_literal, timestamp_literal
from tillwatch.functions.money import total
from tillwatch.functions.scoring import DEFAULT_ANOMALY_RULE, AnomalyRule
from tillwatch.jobs.incremental import (
    Arrivals,
    DateSet,
    merge_batch,
    merge,
    refresh_results,
)
from tillwatch.operators.quality import invalid_value_reason
from tillwatch.operators.reports import sales_by_region_and_day
from tillwatch.operators.skew import Transform
from tillwatch.operators.store_anomalies import find_shortfalls, store_day_totals
from tillwatch.session import utc_now
from tillwatch.sources.warehouse import BatchId, Table, Warehouse, get_distinct_months
from tillwatch.streaming.files import start

# Updates a derived table after new rows have been merged into the clean table.
DownstreamUpdater = Callable[[Warehouse, Arrivals], None]


def ingest(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to the raw fact table or to ``rejected_sales``, and log each batch."""

    def sink(batch_df: DataFrame, batch: BatchId) -> None:
        validated = batch_df.withColumn("reason", invalid_value_reason())
        is_valid = validated.reason.isNull()
        warehouse.raw.append(validated.filter(is_valid).drop("reason"), batch)
        warehouse.table("rejected_sales").append(validated.filter(~is_valid), batch)
        log_entry = validated.agg(
            F.lit(batch.number).cast("long").alias("batch_id"),
            timestamp_literal(utc_now()).alias("load_timestamp"),
            F.count_if(is_valid).alias("accepted_rows"),
            F.count_if(~is_valid).alias("rejected_rows"),
        )
        warehouse.table("batch_log").append(log_entry, batch)

    return start(stream, warehouse, "ingest", sink, every)


def summarize_ingestion_by_delivery(warehouse: Warehouse) -> DataFrame:
    """Total the rows and revenue ``ingest`` accepted and rejected by ``delivery_date``, which the stream must have."""
    ingested = warehouse.raw.read().unionByName(
        warehouse.table("rejected_sales").read(), allowMissingColumns=True
    )
    is_valid = ingested.reason.isNull()
    return ingested.groupBy("delivery_date").agg(
        F.count_if(is_valid).alias("accepted_rows"),
        F.count_if(~is_valid).alias("rejected_rows"),
        total(F.when(is_valid, ingested.net_sales)).alias("accepted_revenue"),
        total(F.when(~is_valid, ingested.net_sales)).alias("rejected_revenue"),
    )


def start_clean_upsert_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    followers: Sequence[DownstreamUpdater] = (),
    every: str | None = None,
    into_raw: bool = True,
) -> StreamingQuery:
    """Upsert incoming rows into the clean table, then run each downstream updater in ``followers``.

    Rows are also appended exactly once to the raw table, if it exists. Disable ``into_raw`` if ``ingest`` writes it.
    """

    def sink(batch_df: DataFrame, batch: BatchId) -> None:
        arrivals = Arrivals.of(batch_df)
        if into_raw:
            merge_batch(warehouse, arrivals, batch)
        else:
            merge(warehouse.clean, arrivals)
        for update_downstream in followers:
            update_downstream(warehouse, arrivals)

    return start(stream, warehouse, "clean", sink, every)


def _recompute_days(
    target: Table, clean: Table, days: DateSet, transform: Transform
) -> None:
    """Recompute ``days`` of a derived table, or build it in full if it does not exist yet."""
    if target.exists():
        target.replace_days(transform(clean.read_days(days)), days)
    else:
        target.replace(transform(clean.read()))


def update_anomaly_results(
    warehouse: Warehouse, arrivals: Arrivals, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> None:
    """Update the chain-wide ``anomaly_results`` using the stored date dimension."""
    refresh_results(warehouse, warehouse.calendar.read(), arrivals.days, rule=rule)


def update_store_alerts(warehouse: Warehouse, arrivals: Arrivals) -> None:
    """Update ``open_store_alerts``, adding alerts for sales drops and removing those that no longer apply."""
    totals = warehouse.table("store_day_totals")
    alerts = warehouse.table("open_store_alerts")
    days = arrivals.days
    _recompute_days(
        totals,
        warehouse.clean,
        days,
        lambda clean: store_day_totals(clean, warehouse.calendar.read()),
    )
    if not alerts.exists():
        alerts.replace(find_shortfalls(totals.read()))
        return
    # A changed total can affect any later baseline for its store, but never an earlier one.
    start_month = min(get_distinct_months(days) - {None}, default=date.max)
    stores = arrivals.rows.select("store_id").distinct()
    months = {month for month in alerts.months() if month >= start_month}
    rescored = find_shortfalls(totals.read().join(stores, "store_id", "left_semi"))
    unchanged = alerts.read(months).join(stores, "store_id", "left_anti")
    alerts.replace_months(
        rescored.filter(F.col("sale_date") >= date_literal(start_month)).unionByName(
            unchanged
        ),
        months,
    )


def update_region_revenue(warehouse: Warehouse, arrivals: Arrivals) -> None:
    """Update ``region_daily_sales`` using the store dimension. Superseded amounts are excluded from the totals."""
    region_sales = warehouse.table("region_daily_sales")
    stores = warehouse.stores.read()
    _recompute_days(
        region_sales,
        warehouse.clean,
        arrivals.days,
        lambda clean: sales_by_region_and_day(clean, stores),
    )
