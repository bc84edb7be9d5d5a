"""Tests for incremental loads and warehouse maintenance across multiple runs, driven through the CLI."""

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import (
    calendar,
    calendar_rows,
    day,
    fact,
    to_decimal,
    sale,
    write_parquet,
    write_tables,
)
from tests.comparison import assert_same_rows
from tillwatch.cli import main
from tillwatch.jobs import daily
from tillwatch.jobs.export import run_export
from tillwatch.jobs.incremental import merge_deliveries
from tillwatch.jobs.transform import run_transform
from tillwatch.plans import modelling, upkeep
from tillwatch.schemas import (
    DELIVERIES_SCHEMA,
    FACT_SCHEMA,
    PRODUCTS_SCHEMA,
    STORES_SCHEMA,
)
from tillwatch.session import create_literal_df
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse

HISTORY = [sale(0), sale(0), sale(1), sale(40)]
DELIVERED = [sale(1, amount=70, hours=50), sale(41)]
INCREMENT = [(*row, day(42)) for row in DELIVERED]


def reload_warehouse(warehouse: Warehouse, sales: list[tuple]) -> Warehouse:
    spark = warehouse.spark
    warehouse.stores.replace(
        create_literal_df(spark, [(1, "One", "North", "Ash", None)], STORES_SCHEMA)
    )
    warehouse.products.replace(
        create_literal_df(spark, [(1, "Item", "A", to_decimal(1))], PRODUCTS_SCHEMA)
    )
    run_transform(
        warehouse,
        warehouse.raw.replace(fact(spark, sales)),
        warehouse.calendar.replace(calendar(spark)),
    )
    run_export(warehouse)
    return warehouse


def document(warehouse: Warehouse) -> dict:
    return json.loads(Path(warehouse.dashboard.path).read_text()) | {
        "generated_at": None
    }


def test_incremental_load_matches_full_reload(spark, warehouse, tmp_path):
    def run_cli(*args: str) -> int:
        return main([*args, "--warehouse", warehouse.root.path])

    reload_warehouse(warehouse, HISTORY)
    input_path = str(tmp_path / "input.parquet")
    write_parquet(
        Path(input_path),
        [*INCREMENT, (*sale(43), day(44)), (*sale(None), day(44))],
        DELIVERIES_SCHEMA,
    )
    with mock.patch.object(
        daily, "run_export", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        run_cli("update", "--input", input_path)
    assert run_cli("update", "--input", input_path) == 0
    assert (document(warehouse)["raw_count"], document(warehouse)["dupes"]) == (6, 2)

    assert (
        run_cli("merge", "--input", input_path)
        == run_cli("compact", "fact_daily_sales_clean")
        == 0
    )
    assert run_cli("release") == 0
    reloaded = reload_warehouse(
        Warehouse(spark, str(tmp_path / "reloaded")), [*HISTORY, *DELIVERED, sale(43)]
    )
    assert document(warehouse) == document(reloaded)
    for name in ("fact_daily_sales", "fact_daily_sales_clean"):
        actual_df = Warehouse(spark.newSession(), warehouse.root.path).sql(
            f"SELECT * FROM {name}"
        )
        assert_same_rows(actual_df.collect(), reloaded.table(name).read().collect())


def test_republish_does_not_read_unchanged_months(spark, warehouse, tmp_path):
    history = [*HISTORY, sale(70), sale(None, None, None)]
    first = [
        *DELIVERED,
        sale(None, None, None, amount=3, hours=60),
        sale(0, amount=None, units=None, hours=60),
    ]
    second = [sale(41, amount=8, hours=70), sale(1, amount=9, hours=70)]
    third = [sale(1, amount=2, units=5, hours=80)]
    march_folders = set(reload_warehouse(warehouse, history).clean.folders({day(60)}))
    for batches in ([first, second], [third]):
        reopened = Warehouse(spark, warehouse.root.path)
        delivery_rows = [
            (*row, day(80 + index))
            for index, rows in enumerate(batches)
            for row in rows
        ]
        merge_deliveries(
            reopened, create_literal_df(spark, delivery_rows, DELIVERIES_SCHEMA)
        )
        with mock.patch.object(
            reopened.clean, "read_folders", wraps=reopened.clean.read_folders
        ) as read_spy:
            daily.republish(reopened, {row[0] for row in delivery_rows})
        assert march_folders and not any(
            march_folders & set(call.args[0]) for call in read_spy.call_args_list
        )

    reloaded = reload_warehouse(
        Warehouse(spark, str(tmp_path / "reloaded")), history + first + second + third
    )
    assert document(warehouse) == document(reloaded)


def test_reload_replaces_dashboard_totals_and_expires_old_version(warehouse):
    reload_warehouse(reload_warehouse(warehouse, HISTORY), DELIVERED)
    assert (
        document(warehouse)["clean_count"],
        document(warehouse)["total_revenue"],
    ) == (2, 170)
    expired = warehouse.clean.expired_folders(datetime.max)
    assert sum(folder.startswith("_totals/") for folder in expired) == 1
    assert warehouse.clean.free_own_copies(datetime.max) == expired
    assert warehouse.clean.totals.read().count() == 4


def test_unchecked_merge_stream_and_backfill_keep_raw_table_in_sync(
    spark, warehouse, tmp_path
):
    def run_and_collect_raw(*args: str) -> list:
        assert (
            main(
                [
                    *args,
                    "--input",
                    str(tmp_path / "input"),
                    "--warehouse",
                    warehouse.root.path,
                ]
            )
            == 0
        )
        return warehouse.raw.read().collect()

    run_transform(
        warehouse,
        warehouse.raw.replace(fact(spark, HISTORY)),
        warehouse.calendar.replace(calendar(spark)),
    )
    write_parquet(tmp_path / "input/sales.parquet", INCREMENT, DELIVERIES_SCHEMA)
    for _ in range(2):
        assert_same_rows(
            run_and_collect_raw("merge", "--unchecked"), HISTORY + DELIVERED
        )
    assert_same_rows(run_and_collect_raw("stream", "clean"), HISTORY + DELIVERED * 2)
    assert_same_rows(
        run_and_collect_raw("backfill", "--month", "2024-01"),
        [sale(40), sale(41), *DELIVERED],
    )


def test_compaction_leaves_one_stored_row_per_sale(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fact_daily_sales=[*HISTORY, sale(None)],
        fact_sales_increment=INCREMENT,
    )
    expected = [
        ("2024-01", 2, 170.0, 2, 2, 2, 1),
        ("2024-02", 2, 200.0, 2, 2, 2, 1),
        (None, 1, 100.0, 1, 1, 1, 1),
    ]
    assert_same_rows(upkeep.clean_compaction(spark, data_dir).collect(), expected)


def test_retention_deletes_oldest_of_three_versions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_daily_sales=HISTORY, fact_sales_increment=INCREMENT
    )
    versions = (
        upkeep.reload_retention(spark, data_dir)
        .filter("table_name = 'fact_daily_sales'")
        .collect()
    )
    assert [(*version[1:5], version.stored_bytes > 0) for version in versions] == [
        (1, "FREED", None, None, False),
        (2, "RETAINED", 4, 400, True),
        (3, "CURRENT", 6, 570, True),
    ]


@pytest.mark.parametrize(
    ("sales", "raw", "clean", "results"),
    [
        ([], (0, 0), (0, 0), (0, 0)),
        (
            [sale(), sale(), sale(1, amount=None), *[sale(None, None, None)] * 2],
            (5, 400),
            (3, 200),
            (2, 100),
        ),
    ],
)
def test_retention_aggregates_retained_versions_in_one_query(
    spark, tmp_path, sales, raw, clean, results
):
    data_dir = write_tables(
        tmp_path, fact_daily_sales=sales, dim_date=calendar_rows(range(2))
    )
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as collect_spy:
        report_df = upkeep.reload_retention(spark, data_dir)
    assert collect_spy.call_count == 1
    totals = {
        "fact_daily_sales": raw,
        "fact_daily_sales_clean": clean,
        "anomaly_results": results,
    }
    expected = {
        (name, run_no): totals[name] if run_no > 1 else (None, None)
        for name in totals
        for run_no in (1, 2, 3)
    }
    assert {row[:2]: row[3:5] for row in report_df.collect()} == expected


def test_query_overwrites_previous_output_in_given_warehouse(
    warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.root.path]
    for index, sales in enumerate([HISTORY, DELIVERED]):
        data_dir = write_tables(tmp_path / str(index), fact_daily_sales=sales)
        assert (
            main(["query", "version_history", "--input", data_dir, *warehouse_args])
            == 0
        )
    assert main(["query", "monthly_sales", "--input", data_dir, *warehouse_args]) == 2
    capsys.readouterr()
    assert (
        main(["sql", "SELECT count(*) AS n FROM sale_versions", *warehouse_args])
        == main(["expired", *warehouse_args])
        == 0
    )
    assert capsys.readouterr().out.split() == "+---+ | n| +---+ | 2| +---+".split()
    assert main(["expired", "--keep-hours", "0", *warehouse_args]) == 0
    _, path = capsys.readouterr().out.split()
    assert "/sale_versions/0000000001-" in path and Path(path).exists()


def test_scoring_reuses_saved_cause_model(spark, warehouse, messy_dir, tmp_path):
    predictions = modelling.cause_model_scoring(
        spark, messy_dir, warehouse.root.path
    ).collect()
    inputs = InputTables(spark, messy_dir)
    model_files = sorted(Path(warehouse.root.path).glob("cause_model/**/*"))
    calendar_dates = {row.date for row in inputs.calendar.collect()}
    existing_keys = {row[1::-1] for row in inputs.fact.collect()}
    affected_keys = {
        row[1::-1]
        for row in inputs.deliveries.dropna(subset=["store_id", "date"]).collect()
    }
    assert {row[:2]: row.is_new for row in predictions} == {
        key: key not in existing_keys
        for key in affected_keys
        if key[1] in calendar_dates
    }

    warehouse.products.replace(inputs.products)
    run_transform(warehouse, inputs.fact, warehouse.calendar.replace(inputs.calendar))
    write_parquet(tmp_path / "new.parquet", [sale(93), sale(99)], FACT_SCHEMA)
    assert (
        main(
            [
                "score-causes",
                "--input",
                str(tmp_path / "new.parquet"),
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    stored_rows = warehouse.table("predicted_causes").read().collect()
    assert sorted(row[:2] for row in stored_rows) == sorted(
        {(1, day(93)), (1, day(99)), *(row[:2] for row in predictions)}
    )
    assert all(row.predicted_cause and 0 < row.confidence <= 1 for row in stored_rows)
    assert sorted(Path(warehouse.root.path).glob("cause_model/**/*")) == model_files
