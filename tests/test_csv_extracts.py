"""Tests for reading and writing CSV extracts. All malformed files are synthetic."""

import csv
from datetime import date, datetime
from itertools import cycle

import pytest

from tests.builders import HEADER, csv_text, fact, to_decimal, sale
from tests.comparison import assert_same_rows
from tillwatch.schemas import FACT_SCHEMA, STORES_SCHEMA
from tillwatch.session import create_literal_df
from tillwatch.sources.csv_extracts import HeaderError, read_extract, write_extract

CSV_LINE = "2024-01-01,1,1,1,100.00,1,2024-01-02 01:00:00"

EDGE_CASE_TEXTS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"wrapped"',
        "back\\slash\\",
        '\\"',
        "#first",
        "'single'",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "ends\n",
        "\n\nblank lines\n\n",
    ),
    *(
        " padded ",
        " ",
        "\ttab\t",
        "Füñf 𝄞",
        "\ufeffmark",
        "nul\0byte",
        "null",
        "NaN",
        "x" * 50_000,
    ),
]


def read(spark, tmp_path, text: str, schema=FACT_SCHEMA, **options) -> list:
    path = tmp_path / "extract.csv"
    path.write_bytes(text.encode())
    return read_extract(spark, str(path), schema, **options).collect()


def test_text_round_trip(spark, tmp_path):
    rows = [
        (store_id, text, text, text, date(1, 1, 1))
        for store_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None,) * 5] * 2
    write_extract(
        create_literal_df(spark, rows, STORES_SCHEMA).repartition(3),
        str(tmp_path / "stores"),
    )
    assert_same_rows(
        read_extract(spark, str(tmp_path / "stores"), STORES_SCHEMA).collect(), rows
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_text_from_external_writer_is_preserved(spark, tmp_path, ending):
    rows = [
        (store_id, text, None, text, None)
        for store_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        read(
            spark,
            tmp_path,
            csv_text(STORES_SCHEMA.names, rows, lineterminator=ending),
            STORES_SCHEMA,
        ),
        rows,
    )


@pytest.mark.parametrize("endings", [("\r\n", "\n", "\n"), ("\n", "\r\n", "\r\n\r\n")])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_mixed_line_endings(spark, tmp_path, endings, quoting):
    rows = [
        (store_id, text, None, "Ash", None)
        for store_id, text in enumerate([*EDGE_CASE_TEXTS, None, None, "a", "b"])
    ]
    # Put the name column last so that an unstripped carriage return would show up in its value.
    records = [
        csv_text([*row[2:], *row[:2]], [], quoting=quoting)[:-2]
        for row in (STORES_SCHEMA.names, *rows)
    ]
    text = "".join(record + ending for record, ending in zip(records, cycle(endings)))
    assert_same_rows(read(spark, tmp_path, text, STORES_SCHEMA), rows)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("last_name", "is_split"),
    [('a "b", c', True), ("two\nlines", False), ("lone\rone", False)],
)
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, set_conf, last_name, is_split
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    rows = [
        (store_id, name, None, None, None)
        for store_id, name in enumerate(["One"] * 300 + [last_name])
    ]
    assert_same_rows(
        read(spark, tmp_path, csv_text(STORES_SCHEMA.names, rows), STORES_SCHEMA), rows
    )
    assert (
        read_extract(spark, str(tmp_path), STORES_SCHEMA).rdd.getNumPartitions() > 1
    ) == is_split


def test_line_ending_is_stripped_from_record_with_missing_fields(spark, tmp_path):
    assert read(
        spark, tmp_path, csv_text(STORES_SCHEMA.names, [[1, "One"]]), STORES_SCHEMA
    ) == [(1, "One", None, None, None)]


def test_numeric_and_datetime_round_trip(spark, tmp_path):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (
            date(9999, 12, 31),
            2**63 - 1,
            -(2**63),
            -(2**31),
            to_decimal("-9999999999.99"),
            0,
            dst_gap_timestamp,
        )
    ]
    rows += [(None,) * 7, sale(), sale()]
    write_extract(fact(spark, rows), str(tmp_path / "fact"))
    assert_same_rows(
        read_extract(spark, str(tmp_path / "fact"), FACT_SCHEMA).collect(), rows
    )


def test_compression_preserves_rows_and_reduces_size(spark, tmp_path):
    stores = [
        (store_id, text, text, text, None)
        for store_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sales = [(None,) * 7, *(sale(product=i, amount=i * 1.37) for i in range(1000))]
    for name, rows, schema in [
        ("stores", stores, STORES_SCHEMA),
        ("sales", sales, FACT_SCHEMA),
    ]:
        write_extract(
            create_literal_df(spark, rows, schema),
            str(tmp_path / name),
            compressed=True,
        )
        assert_same_rows(
            read_extract(spark, str(tmp_path / name), schema).collect(), rows
        )
        assert (
            sum(part.stat().st_size for part in (tmp_path / name).iterdir())
            < len(csv_text(schema.names, rows)) / 3
        )


def test_empty_string_becomes_null(spark, tmp_path):
    assert read(
        spark, tmp_path, ",".join(STORES_SCHEMA.names) + '\n1,"",,"",\n', STORES_SCHEMA
    ) == [(1, None, None, None, None)]


def test_columns_are_resolved_by_name(spark, tmp_path):
    header = ["net_sales", "a.note", "", "DATE", *reversed(FACT_SCHEMA.names)]
    assert read(
        spark,
        tmp_path,
        csv_text(header, [[7, "a, b", "", "x", *reversed(sale(store=2))]]),
    ) == [sale(store=2)]


def test_byte_order_mark_and_blank_lines_are_skipped(spark, tmp_path):
    assert read(spark, tmp_path, f"\ufeff{HEADER}\r\n\r\n{CSV_LINE}\r\n\r\n") == [
        sale()
    ]


def test_multiline_option_allows_newlines_in_extra_column(spark, tmp_path):
    assert read(
        spark, tmp_path, f'{HEADER},note\n{CSV_LINE},"two\nlines"\n', multiline=True
    ) == [sale()]


@pytest.mark.parametrize("text", ["", HEADER.upper(), HEADER.replace(",net_sales", "")])
def test_missing_column_raises_header_error(spark, tmp_path, text):
    with pytest.raises(HeaderError, match="net_sales"):
        read(spark, tmp_path, text)


def test_type_mismatch_raises_error(spark, tmp_path):
    with pytest.raises(
        Exception, match=r"extract.csv: net_sales does not fit decimal\(12,2\): NaN"
    ):
        read(
            spark,
            tmp_path,
            f"{HEADER}\n{CSV_LINE}\n{CSV_LINE.replace('100.00', 'NaN')}\n",
        )


def test_inconsistent_column_order_across_files_raises_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{CSV_LINE}\n")
    (tmp_path / "b.csv").write_text(
        f"{HEADER.replace('store_id,product_id', 'product_id,store_id')}\n{CSV_LINE}\n"
    )
    with pytest.raises(Exception, match="does not conform"):
        read_extract(spark, str(tmp_path), FACT_SCHEMA).collect()
