"""Streaming tests. Each run simulates a restart with a new query and Warehouse on the same directories."""

import itertools
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    calendar,
    day,
    fact,
    make_timestamp,
    to_decimal,
    sale,
    write_parquet,
)
from tests.comparison import assert_same_rows
from tillwatch.schemas import FACT_SCHEMA, STORES_SCHEMA
from tillwatch.session import create_literal_df
from tillwatch.sources.files import Location
from tillwatch.sources.warehouse import BatchId, Warehouse
from tillwatch.streaming import feed, sales
from tillwatch.streaming.files import read_sales_stream

maintain_anomaly_results = partial(
    sales.start_clean_upsert_stream, followers=[sales.update_anomaly_results]
)
maintain_store_alerts = partial(
    sales.start_clean_upsert_stream, followers=[sales.update_store_alerts]
)
maintain_region_revenue = partial(
    sales.start_clean_upsert_stream, followers=[sales.update_region_revenue]
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that writes one landing file, runs ``job`` to completion and returns the rows of ``table``.

    If ``crash_after`` names a table, the first run fails right after committing to it, before Spark
    checkpoints the batch, so the next run replays the batch.
    """
    file_ids = itertools.count()

    def run_stream(job) -> None:
        job(
            read_sales_stream(spark, str(tmp_path / "landing")),
            Warehouse(spark, warehouse.root.path),
        ).awaitTermination()

    def write_and_run(job, rows, table: str, crash_after: str | None = None) -> list:
        write_parquet(
            tmp_path / "landing" / f"{next(file_ids)}.parquet", rows, FACT_SCHEMA
        )
        original_write_text = Location.write_text

        def commit_and_crash(location, text, **options):
            original_write_text(location, text, **options)
            if f"/{crash_after}/" in location.path:
                raise RuntimeError("power cut")

        if crash_after:
            with mock.patch.object(Location, "write_text", commit_and_crash):
                with pytest.raises(StreamingQueryException, match="power cut"):
                    run_stream(job)
        run_stream(job)
        return warehouse.table(table).read().collect()

    return write_and_run


def test_every_row_is_stored_exactly_once(deliver, warehouse):
    deliver(sales.ingest, [sale(), sale(), sale(store=None)], "fact_daily_sales")
    raw_rows = deliver(
        sales.ingest,
        [sale(1), sale(units=-1)],
        "fact_daily_sales",
        crash_after="fact_daily_sales",
    )
    assert_same_rows(raw_rows, [sale(), sale(), sale(1)])
    rejected_rows = warehouse.table("rejected_sales").read().collect()
    assert_same_rows(
        rejected_rows,
        [(*sale(store=None), "NULL_VALUE"), (*sale(units=-1), "NEGATIVE_VALUE")],
    )
    assert sorted(
        warehouse.table("batch_log").read().drop("load_timestamp").collect()
    ) == [(0, 2, 1), (1, 1, 1)]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, deliver, warehouse
):
    warehouse.raw.append(
        fact(spark, [sale()]), BatchId("ingest", 0, "id in the lost checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint that is gone"):
        deliver(sales.ingest, [sale(1)], "fact_daily_sales")


def test_upsert_applies_late_correction_and_ignores_stale_version(deliver):
    table = "fact_daily_sales_clean"
    correction = sale(0, amount=5, hours=9000)
    deliver(sales.start_clean_upsert_stream, [sale(0), sale(1), sale(400)], table)
    clean_rows = deliver(
        sales.start_clean_upsert_stream,
        [correction, sale(1, amount=999, hours=1)],
        table,
        crash_after=table,
    )
    assert_same_rows(clean_rows, [correction, sale(1), sale(400)])


def test_correction_replaces_amount_and_relabels_later_days(spark, deliver, warehouse):
    def run_and_get_labels(rows, **options) -> list[tuple]:
        results = deliver(maintain_anomaly_results, rows, "anomaly_results", **options)
        return sorted(
            (row.sale_date, row.daily_sales, row.anomaly_type) for row in results
        )

    warehouse.calendar.replace(calendar(spark))
    assert run_and_get_labels([sale(30, amount=1000), sale(31)]) == [
        (day(30), 1000, "NORMAL"),
        (day(31), 100, "DROP"),
    ]
    corrected = run_and_get_labels(
        [sale(30, hours=99)], crash_after="fact_daily_sales_clean"
    )
    assert corrected == [(day(30), 100, "NORMAL"), (day(31), 100, "NORMAL")]


def test_alerts_are_retracted_when_late_data_resolves_anomaly(
    spark, deliver, warehouse
):
    def run_and_get_alerts(rows, **options) -> set[tuple]:
        return {
            row[:2]
            for row in deliver(
                maintain_store_alerts, rows, "open_store_alerts", **options
            )
        }

    warehouse.calendar.replace(calendar(spark))
    first_batch = [
        sale(0),
        sale(1, amount=10),
        sale(40, store=2, amount=1000),
        sale(70, store=2),
    ]
    assert run_and_get_alerts(first_batch) == {(1, day(1)), (2, day(70))}
    assert run_and_get_alerts(
        [sale(40, store=2, hours=99)], crash_after="store_day_totals"
    ) == {(1, day(1))}
    assert run_and_get_alerts([sale(1, product=2, amount=90)]) == set()


def test_region_totals_exclude_superseded_versions(spark, deliver, warehouse):
    warehouse.stores.replace(
        create_literal_df(spark, [(1, "One", "North", "Ash", None)], STORES_SCHEMA)
    )
    table = "region_daily_sales"
    deliver(
        maintain_region_revenue,
        [sale(0), sale(0, product=2), sale(1), sale(None)],
        table,
    )
    actual = deliver(
        maintain_region_revenue,
        [sale(0, amount=7, units=3, hours=99)],
        table,
        crash_after=table,
    )
    expected = [
        (day(0), to_decimal(107), 4),
        (day(1), to_decimal(100), 1),
        (None, to_decimal(100), 1),
    ]
    assert_same_rows(actual, [("North", *row) for row in expected])


def test_hourly_quality_counts_duplicates_across_batches(deliver):
    table = "hourly_load_quality"
    deliver(
        feed.start_hourly_quality_stream,
        [sale(hours=25.1), sale(hours=26), sale(hours=None)],
        table,
    )
    hourly_rows = deliver(
        feed.start_hourly_quality_stream,
        [sale(hours=25.9)],
        table,
        crash_after="load_marks",
    )
    assert sorted(hourly_rows) == [
        (make_timestamp(1, 1), 2, 0, 0, 1, False),
        (make_timestamp(1, 2), 1, 0, 0, 0, True),
    ]


def test_late_row_merges_two_sessions_across_month_boundary(deliver):
    table = "upload_sessions"
    assert (
        len(
            deliver(
                feed.start_upload_sessions_stream,
                [sale(0), sale(30, hours=23.75), sale(30, hours=24.75)],
                table,
            )
        )
        == 3
    )
    sessions = deliver(
        feed.start_upload_sessions_stream,
        [sale(29, hours=48.25)],
        table,
        crash_after=table,
    )
    assert sorted(sessions) == [
        (1, make_timestamp(1, 1), make_timestamp(1, 1), 1, day(0), day(0)),
        (1, make_timestamp(30, 23.75), make_timestamp(30, 24.75), 3, day(29), day(30)),
    ]
