import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import day, fact, sale
from tests.comparison import assert_same_rows
from tillwatch.session import create_literal_df, get_shared_dir, utc_now
from tillwatch.sources.files import Location
from tillwatch.sources.json_document import read_flattened_document, write_document
from tillwatch.sources.warehouse import BatchId, Warehouse


def test_reading_unpublished_table_raises(warehouse):
    assert not warehouse.raw.exists()
    with pytest.raises(FileNotFoundError):
        warehouse.raw.read()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.raw.replace(fact(spark, [sale()]))
    with pytest.raises(Exception, match="disk full"):
        warehouse.raw.replace(
            fact(spark, [sale(1)]).withColumn(
                "date", F.raise_error("disk full").cast("date")
            )
        )
    assert warehouse.raw.read().collect() == [sale()]


def test_uncommitted_rows_are_not_visible(spark, warehouse):
    warehouse.clean.replace(fact(spark, [sale()]))
    with mock.patch.object(
        Location, "write_text", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        warehouse.clean.replace(fact(spark, [sale(1)]))
    assert warehouse.clean.read().collect() == [sale()]
    # The uncommitted folder could belong to an in-progress write, so it expires only after a later commit.
    assert not warehouse.clean.expired_folders(utc_now())
    warehouse.clean.append(fact(spark, [sale(2)]))
    assert len(warehouse.clean.expired_folders(utc_now())) == 1


def test_replace_days_preserves_other_days_without_rewriting_other_months(
    spark, warehouse
):
    table = warehouse.clean
    table.replace(fact(spark, [sale(0), sale(1), sale(40), sale(70), sale(None)]))
    february_files = table.read({day(31)}).inputFiles()
    table.replace_days(
        fact(spark, [sale(1, amount=5), sale(None, amount=6)]), {day(1), day(70), None}
    )
    assert_same_rows(
        table.read().collect(),
        [sale(0), sale(1, amount=5), sale(40), sale(None, amount=6)],
    )
    assert table.read({day(31)}).inputFiles() == february_files


def test_partitioned_write_uses_concurrent_writers_and_restores_conf(spark, warehouse):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writer_limits = []

    def save_spy(*args):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(*args)

    rows = [
        sale(31 * month, product=product_id)
        for product_id in (1, 2)
        for month in range(30)
    ]
    with mock.patch.object(DataFrameWriter, "save", save_spy):
        assert_same_rows(warehouse.raw.replace(fact(spark, rows)).collect(), rows)
    assert 12 < min(writer_limits) < len(warehouse.raw.months())
    assert spark.conf.get(conf_key, None) is None


def test_stored_table_is_smaller_than_default_parquet(spark, warehouse, tmp_path):
    sales_df = fact(spark, [sale(product=i, amount=i * 1.37) for i in range(5000)])
    sales_df.write.parquet(str(tmp_path / "plain"))
    assert warehouse.raw.replace(sales_df).collect() == sales_df.collect()
    assert (
        warehouse.raw.location.size()
        < 0.8 * Location(spark, str(tmp_path / "plain")).size()
    )


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id in [
        BatchId("a"),
        BatchId("a"),
        BatchId("b"),
        BatchId("a", 1),
        BatchId("a"),
    ]:
        warehouse.raw.append(fact(spark, [sale()]), batch_id)
        warehouse.raw.compact()
    assert warehouse.raw.read().count() == 3


def test_run_deletes_only_its_own_expired_versions(spark, warehouse):
    previous_run_df = warehouse.raw.replace(fact(spark, [sale()]))
    table = Warehouse(spark, warehouse.root.path).raw
    versions, timestamps = zip(
        *[
            (table.replace(fact(spark, [sale(offset)])), utc_now())
            for offset in range(1, 5)
        ]
    )
    assert [df.collect() for df in versions] == [
        [sale(offset)] for offset in range(1, 5)
    ]

    assert len(table.expired_folders(timestamps[1])) == 2
    assert len(table.free_own_copies(timestamps[1])) == 1 and not table.free_own_copies(
        timestamps[1]
    )
    assert versions[1].collect() == [sale(2)]
    assert len(table.free_own_copies(datetime.max)) == 2
    assert (previous_run_df.collect(), table.read().collect()) == ([sale()], [sale(4)])
    assert len(table.expired_folders(datetime.max)) == 1


def test_file_write_is_atomic(spark, tmp_path):
    target = Location(spark, str(tmp_path)) / "note.txt"
    target.write_text("old")
    with pytest.raises(RuntimeError), target.publishing() as writer:
        writer.write("half")
        raise RuntimeError
    with pytest.raises(FileExistsError):
        target.write_text("second writer", overwrite=False)
    assert (target.read_text(), Location(spark, str(tmp_path)).names()) == (
        "old",
        ["note.txt"],
    )


def test_overwrite_succeeds_when_plain_rename_fails(spark, tmp_path):
    target = Location(spark, str(tmp_path / "note.txt"))
    target.write_text("old")
    file_system, path = target._resolve()
    mock_hdfs = mock.Mock(wraps=file_system, **{"rename.return_value": False})
    with mock.patch.object(target, "_resolve", return_value=(mock_hdfs, path)):
        target.write_text("new and longer")
    assert target.read_text() == "new and longer"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.usefixtures("as_if_large")
def test_json_document_round_trips_across_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1500)
    names = [None, "", 'looks like\n    {\n      "id": 1\n    }', "𝄞 \\", "12"]
    records = [{"id": i, "name": names[i % 5]} for i in range(300)]
    df = create_literal_df(
        spark, [record.values() for record in records], "id bigint, name string"
    ).repartition(4)
    target = Location(spark, str(tmp_path / "document.json"))
    write_document(
        target, {"count": 300}, {"rows": df.orderBy(F.desc("id")), "none": df.limit(0)}
    )

    expected = {"count": 300, "rows": records[::-1], "none": []}
    assert (
        Path(target.path).read_text()
        == json.dumps(expected, indent=2, ensure_ascii=False) + "\n"
    )
    expected_rows = [("summary", 0, "count", None, 300.0)]
    for position, record in enumerate(expected["rows"], start=1):
        expected_rows.append(("rows", position, "id", None, float(record["id"])))
        expected_rows.append(("rows", position, "name", record["name"], None))
    assert_same_rows(
        read_flattened_document(target, {"id": "rows"}).collect(), expected_rows
    )


@pytest.mark.parametrize(
    "rows",
    [[], [sale(), sale(), sale(40), sale(None, None, None, None, None, None, None)]],
)
def test_row_count_uses_parquet_footers(spark, warehouse, scans_of, rows):
    warehouse.raw.replace(fact(spark, rows))
    assert (warehouse.raw.row_count(), scans_of(warehouse.raw)) == (len(rows), 0)
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) is None
