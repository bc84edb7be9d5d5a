from datetime import timedelta

import pytest

from tests.builders import calendar, csv_text, day, fact, sale
from tillwatch.cli import main
from tillwatch.schemas import DELIVERIES_SCHEMA, FACT_SCHEMA
from tillwatch.session import utc_now


@pytest.fixture
def command(warehouse, tmp_path):
    return lambda *args: main(
        [*args, "--input", str(tmp_path / "input"), "--warehouse", warehouse.root.path]
    )


def test_rejected_upload_returns_nonzero_exit_code(warehouse, tmp_path, command):
    (tmp_path / "input").mkdir()
    (tmp_path / "input/good.csv").write_text(
        csv_text(FACT_SCHEMA.names[::-1], [sale()[::-1]])
    )
    (tmp_path / "input/short.csv").write_text("date\n")
    assert command("uploads") == 1
    assert warehouse.table("uploaded_sales").read().collect() == [sale()]
    (rejected,) = warehouse.table("refused_uploads").read().collect()
    assert rejected.file_name == "short.csv" and abs(
        rejected.received_at - utc_now()
    ) < timedelta(minutes=10)


def test_query_result_is_written_as_parquet(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "dq_strict_positive",
                "--input",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
