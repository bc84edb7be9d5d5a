from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import calendar, day, fact, make_timestamp, sale
from tests.comparison import assert_same_rows
from tillwatch.jobs import incremental
from tillwatch.jobs.transform import rebuild_clean, rebuild_results
from tillwatch.schemas import DELIVERIES_SCHEMA
from tillwatch.session import create_literal_df
from tillwatch.sources.files import Location

HISTORY = [sale(0), sale(1), sale(40)]
CORRECTION = sale(0, amount=70, hours=50)
STALE = sale(1, amount=999, hours=24)
NEW = sale(70)
MERGED = [CORRECTION, sale(1), sale(40), NEW]


def deliveries(spark, *batches):
    return create_literal_df(
        spark,
        [(*row, day(90 + n)) for n, rows in enumerate(batches) for row in rows],
        DELIVERIES_SCHEMA,
    )


def collect_log_entries(delivery_log) -> list:
    return delivery_log.orderBy("checked_at").drop("checked_at").collect()


@pytest.fixture(params=["few arrivals", "many arrivals"])
def stored(spark, warehouse, request, monkeypatch):
    if request.param == "many arrivals":
        monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", 0)
    rebuild_clean(warehouse, fact(spark, HISTORY))
    return warehouse


def test_merge_is_idempotent_and_order_independent(spark, stored):
    for batches in (
        [[NEW, STALE], [CORRECTION]],
        [[CORRECTION, sale(0)], [STALE, NEW]],
    ):
        assert_same_rows(
            incremental.merge_deliveries(stored, deliveries(spark, *batches)).collect(),
            MERGED,
        )


def test_interrupted_upsert_does_not_lose_or_duplicate_rows(spark, stored):
    updates_df = fact(spark, [CORRECTION, NEW])
    with mock.patch.object(
        Location, "write_text", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        incremental.upsert(stored.clean, updates_df)
    assert_same_rows(stored.clean.read().collect(), HISTORY)
    incremental.upsert(stored.clean, updates_df)
    assert_same_rows(stored.clean.read().collect(), MERGED)


def test_invalid_delivery_is_held_in_full_until_corrected(spark, stored):
    valid_batch = [CORRECTION, STALE, sale(40)]
    refund = sale(71, amount=-5)
    for _ in range(2):
        incremental.validate_and_merge_deliveries(
            stored, deliveries(spark, valid_batch, [NEW, refund])
        )
    held_rows = stored.table("held_deliveries").read().collect()
    assert_same_rows(
        held_rows, [(*row, day(91), "min_net_sales") for row in (NEW, refund)]
    )

    delivery_log = incremental.validate_and_merge_deliveries(
        stored, deliveries(spark, valid_batch, [NEW])
    )
    assert collect_log_entries(delivery_log) == [
        (day(90), 3, None, 0, 1, 3, 270),
        (day(91), 2, "min_net_sales", 0, 0, 3, 270),
        (day(91), 1, None, 1, 0, 4, 370),
    ]
    assert_same_rows(stored.clean.read().collect(), MERGED)


def test_different_rows_with_same_delivery_date_are_a_new_delivery(spark, stored):
    first_invalid = [sale(71, amount=-5)]
    second_invalid = [sale(72, amount=-5), sale(73)]
    for valid, invalid in [
        ([CORRECTION], first_invalid),
        ([NEW, STALE], second_invalid),
        ([STALE, NEW], second_invalid[::-1]),
    ]:
        delivery_log = incremental.validate_and_merge_deliveries(
            stored, deliveries(spark, valid, invalid)
        )
    logged = [entry[:2] for entry in collect_log_entries(delivery_log)]
    assert logged == [(day(90), 1), (day(91), 1), (day(90), 2), (day(91), 2)]
    assert_same_rows(stored.clean.read().collect(), MERGED)
    assert_same_rows(
        [row[:7] for row in stored.table("held_deliveries").read().collect()],
        first_invalid + second_invalid,
    )


def test_interrupted_release_does_not_lose_or_duplicate_rows(spark, stored):
    stored.raw.replace(fact(spark, HISTORY))
    superseded = sale(0, amount=60, hours=40)
    refund = sale(71, amount=-5)
    held_table = stored.table("held_deliveries")
    incremental.validate_and_merge_deliveries(
        stored, deliveries(spark, [NEW, NEW, superseded, refund], [CORRECTION])
    )
    with mock.patch.object(
        held_table, "replace_days", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        incremental.release_held_deliveries(stored)
    assert incremental.release_held_deliveries(stored).drop(
        "released_at"
    ).collect() == [(day(90), 3, 1, 1, 0, 4, 370)]
    assert [row[:7] for row in held_table.read().collect()] == [refund]
    assert_same_rows(stored.clean.read().collect(), MERGED)
    assert_same_rows(
        stored.raw.read().collect(), [*HISTORY, NEW, NEW, superseded, CORRECTION]
    )


def test_merge_writes_only_changed_rows_until_compaction(spark, stored):
    clean = stored.clean
    snapshot_df = stored.clean.read()
    initial_folders = set(clean.folders())
    latest = sale(0, amount=1, hours=99)
    null_key_sale = sale(None, None, None)
    incremental.merge_deliveries(
        stored, deliveries(spark, [CORRECTION, STALE, NEW, sale(40), (None,) * 7])
    )
    assert_same_rows(
        clean.read_folders(set(clean.folders()) - initial_folders).collect(),
        [CORRECTION, NEW, (None,) * 7],
    )
    incremental.upsert(clean, fact(spark, [latest, null_key_sale]))
    assert_same_rows(clean.read().collect(), [latest, null_key_sale, *MERGED[1:]])

    assert clean.compact() == {day(0), None} and not clean.compact()
    assert_same_rows(
        clean.read_folders(clean.folders()).collect(),
        [latest, null_key_sale, *MERGED[1:]],
    )
    assert_same_rows(snapshot_df.collect(), HISTORY)


def test_backfill_overwrites_only_target_month(spark, stored):
    february_files = stored.clean.read({day(31)}).inputFiles()
    for _ in range(2):
        incremental.backfill_month(
            stored, fact(spark, [CORRECTION, sale(30), sale(31), sale(None)]), "2024-01"
        )
        assert_same_rows(
            stored.clean.read().collect(), [CORRECTION, sale(30), sale(40)]
        )
    assert stored.clean.read({day(31)}).inputFiles() == february_files


def test_refresh_updates_run_date_only_for_changed_and_dependent_days(spark, warehouse):
    rebuild_clean(warehouse, fact(spark, [sale(offset) for offset in range(20)]))
    rebuild_results(warehouse, calendar(spark), run_time=make_timestamp(50))
    changed = incremental.upsert(
        warehouse.clean, fact(spark, [sale(5, amount=800, hours=99)])
    )
    refreshed = incremental.refresh_results(
        warehouse, calendar(spark), changed, run_time=make_timestamp(51)
    ).collect()

    assert {
        row.sale_date for row in refreshed if row.run_date == make_timestamp(51)
    } == set(map(day, range(5, 12)))
    rebuilt = rebuild_results(warehouse, calendar(spark)).collect()
    assert_same_rows([row[1:] for row in refreshed], [row[1:] for row in rebuilt])


def test_arrivals_digest_equals_exact_sum_of_row_hashes(spark):
    df = fact(spark, [(None,) * 7, *(sale(i % 2, product=i) for i in range(200))])
    hashes = df.select(F.xxhash64(*df.columns, *map(F.isnull, df.columns))).collect()
    assert incremental.Arrivals.of(df).digest == sum(row[0] for row in hashes)
