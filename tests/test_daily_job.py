import json
import logging
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import calendar_rows, csv_text, fact, sale
from tests.comparison import assert_same_rows
from tillwatch.jobs.daily import Settings, SupersededRunError, run_daily
from tillwatch.jobs.export import get_daily_totals
from tillwatch.jobs.ingest import LoadError, csv_sources, reload_tables
from tillwatch.jobs.transform import run_transform
from tillwatch.operators.quality import QualityGateRules, RawProfile, build_gate_report
from tillwatch.schemas import STAR_SCHEMA
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse

SALES = [
    sale(29, 1, 1, amount=100, units=1),
    sale(29, 2, 2, amount=200, units=2),
    sale(30, 1, 1, amount=90, units=1),
    sale(30, 1, 1, amount=150, units=2, hours=26),
    sale(30, 2, 1, amount=350, units=3),
    sale(31, 1, 2, amount=100, units=1),
]

LENIENT_SETTINGS = Settings(QualityGateRules(min_rows=1, max_duplicate_pct=20))


def write_extracts(directory: Path, **overrides) -> str:
    tables = {
        "dim_date": calendar_rows(range(40)),
        "dim_store": [
            (1, "One", "North", "Ash", None),
            (2, "Two", "South", None, None),
        ],
        "dim_product": [(1, "Lamp", "Home", 10), (2, "Hat", "Clothing", 5)],
        "fact_daily_sales": SALES,
    }
    directory.mkdir(exist_ok=True)
    for name, rows in (tables | overrides).items():
        (directory / f"{name}.csv").write_text(csv_text(STAR_SCHEMA[name].names, rows))
    return str(directory)


def collect_load_log(warehouse: Warehouse) -> list:
    return (
        warehouse.load_log.read()
        .orderBy("load_timestamp")
        .drop("load_timestamp")
        .collect()
    )


def get_stage_statuses(outcomes) -> list[tuple]:
    return [(outcome.status, outcome.attempts) for outcome in outcomes]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_shared_computation_preserves_results_for_nulls_duplicates_and_empty_input(
    spark, warehouse, request, caplog, tables
):
    def collect_transform_outputs(**kwargs) -> tuple:
        caplog.clear()
        results_df = run_transform(
            warehouse, inputs.fact, inputs.calendar, **kwargs
        ).drop("run_date")
        return (
            warehouse.clean.read().collect(),
            results_df.collect(),
            results_df.dtypes,
            [caplog.messages],
        )

    caplog.set_level(logging.INFO, "tillwatch")
    inputs = InputTables(spark, request.getfixturevalue(tables))
    profile = RawProfile(inputs.fact)
    assert (
        build_gate_report(inputs.fact, profile=profile).collect()
        == build_gate_report(inputs.fact).collect()
    )
    for shared, standalone in zip(
        collect_transform_outputs(profile=profile, sum_per_date=get_daily_totals),
        collect_transform_outputs(),
    ):
        assert_same_rows(shared, standalone)


def test_failed_stage_is_retried_only_once(warehouse, tmp_path):
    input_dir = write_extracts(
        tmp_path / "input", dim_product=[(1, "Lamp", "Home", 10)]
    )
    for attempts in (1, 2, 2):
        outcomes = run_daily(
            warehouse,
            input_dir,
            "monday",
            Settings(LENIENT_SETTINGS.gate, require_known_ids=True),
        )
        assert get_stage_statuses(outcomes) == [
            ("SUCCESS", 1),
            ("FAILED", attempts),
            ("SKIPPED", 0),
            ("SKIPPED", 0),
        ]
        assert outcomes[1].failed_check == "unknown_ids"


def test_superseded_run_cannot_resume(spark, warehouse, tmp_path):
    input_dir = write_extracts(tmp_path / "input")
    with mock.patch.object(
        warehouse.clean, "replace", side_effect=OSError("disk full")
    ):
        assert (
            run_daily(warehouse, input_dir, "monday", LENIENT_SETTINGS)[2].error
            == "disk full"
        )
    warehouse.raw.replace(fact(spark, [sale(amount=-1)]))
    with pytest.raises(SupersededRunError):
        run_daily(warehouse, input_dir, "monday", LENIENT_SETTINGS)
    assert not warehouse.clean.exists()


def test_reload_stops_at_first_failed_table_and_preserves_its_rows(
    spark, warehouse, tmp_path
):
    reload_tables(warehouse, csv_sources(spark, write_extracts(tmp_path / "good")))
    # The price is deliberately invalid and long enough to be truncated in the load log.
    invalid_dir = write_extracts(
        tmp_path / "bad",
        dim_store=[],
        dim_product=[(1, "", "", "?" * 500)],
        fact_daily_sales=[],
    )
    with pytest.raises(LoadError, match="dim_product"):
        reload_tables(warehouse, csv_sources(spark, invalid_dir))

    *successful_loads, (table_name, row_count, status) = collect_load_log(warehouse)[4:]
    assert successful_loads == [
        ("dim_date", 40, "SUCCESS"),
        ("dim_store", 0, "SUCCESS"),
    ]
    assert (table_name, row_count, len(status)) == ("UNKNOWN", 0, len("FAILED: ") + 200)
    assert status.startswith("FAILED: ") and "price does not fit" in status
    assert [
        table.read().count()
        for table in (warehouse.stores, warehouse.products, warehouse.raw)
    ] == [0, 2, 6]
