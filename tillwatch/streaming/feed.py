"""Streaming jobs that monitor the sales feed by load time. Late-arriving rows are never dropped."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import SECONDS_PER_DAY
from tillwatch.operators.calendar import collect_distinct_dates
from tillwatch.operators.loads import (
    SESSION_GAP_MINUTES,
    hourly_quality,
    merge_sessions,
    extract_quality_flags,
    build_partial_sessions,
)
from tillwatch.sources.warehouse import BatchId, Warehouse
from tillwatch.streaming.files import start


def start_hourly_quality_stream(
    stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates ``hourly_load_quality``.

    Exact duplicate counts require all keys seen so far in each hour. These are appended to
    ``load_marks``, from which each batch reads only the affected load dates.
    """
    flags_table = warehouse.table("load_marks")
    quality_table = warehouse.table("hourly_load_quality")

    def sink(batch_df: DataFrame, batch: BatchId) -> None:
        days = collect_distinct_dates(batch_df, "load_timestamp") - {None}
        flags_table.append(extract_quality_flags(batch_df), batch)
        quality_table.replace_days(hourly_quality(flags_table.read_days(days)), days)

    return start(stream, warehouse, "hourly_quality", sink, every)


def start_upload_sessions_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    gap_minutes: int = SESSION_GAP_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``upload_sessions``. A late row may extend a stored session or merge two."""
    sessions = warehouse.table("upload_sessions")

    def sink(batch_df: DataFrame, batch: BatchId) -> None:
        # Only sessions that ended within the session gap of the batch's earliest row, or later, can change.
        earliest_date = min(
            collect_distinct_dates(batch_df, "load_timestamp") - {None},
            default=date.max,
        )
        cutoff = date.fromordinal(
            max(
                earliest_date.toordinal()
                - math.ceil(60 * gap_minutes / SECONDS_PER_DAY),
                1,
            )
        )
        affected_months = {
            month for month in sessions.months() if month >= cutoff.replace(day=1)
        }
        partial_sessions = build_partial_sessions(batch_df, gap_minutes)
        if affected_months:
            partial_sessions = partial_sessions.unionByName(
                sessions.read(affected_months)
            )
        sessions.replace_months(
            merge_sessions(partial_sessions, gap_minutes), affected_months, batch
        )

    return start(stream, warehouse, "upload_sessions", sink, every)
