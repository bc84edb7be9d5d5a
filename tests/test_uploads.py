"""Tests for parsing and loading CSV uploads. The malformed files and values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tests.builders import HEADER, csv_text, to_decimal, sale, uploads
from tests.comparison import assert_same_rows
from tillwatch.functions.parsing import parse_value
from tillwatch.jobs.uploads import load_uploads, scan_uploads
from tillwatch.schemas import FACT_SCHEMA
from tillwatch.session import create_literal_df
from tillwatch.sources.uploads import BLOCK_LINES, parse_uploads_strict

VALID_CSV = csv_text(FACT_SCHEMA.names, [sale(), sale()])


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfitting"),
    [
        (
            FACT_SCHEMA["date"].dataType,
            {" 2024-02-29 ": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-1-1",
                "2024",
                "17/01/2024",
                "0000-01-01",
                "2024-01-01 x",
                "2024-01-01\n",
            ],
        ),
        (
            FACT_SCHEMA["units_sold"].dataType,
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e2", "12 pcs", "\t1", " ", "١٢", "-"],
        ),
        (
            FACT_SCHEMA["net_sales"].dataType,
            {
                "-0.005": to_decimal("-0.01"),
                "1.004": to_decimal(1),
                ".5": to_decimal("0.5"),
                "3.": 3,
                "0." + "9" * 60: 1,
            },
            ["9999999999.995", "1,204.50", "NaN", "1e2", ".", "9" * 60],
        ),
        (
            FACT_SCHEMA["load_timestamp"].dataType,
            {"2024-03-10T02:30:00.123456789": datetime(2024, 3, 10, 2, 30, 0, 123456)},
            [
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10 01:00:60",
                "2024-03-10 01:00:00Z",
                "2024-03-10 01:00",
            ],
        ),
        (
            DoubleType(),
            {" -1.5E2 ": -150.0, "1.0005": 1.0005},
            ["NaN", "inf", "1d", "0x10", "1_000", "1e"],
        ),
    ],
    ids=lambda value: getattr(value, "typeName", str)(),
)
def test_parse_value_enforces_type_format(spark, data_type, fitting, misfitting):
    text_df = create_literal_df(
        spark, [[text] for text in [*fitting, *misfitting]], "text string"
    )
    parsed_df = text_df.select("text", parse_value(F.col("text"), data_type))
    assert dict(parsed_df.collect()) == fitting | dict.fromkeys(misfitting)


def test_columns_are_mapped_by_per_file_header(spark, warehouse):
    long_note = '"' + 'a,""b' * 20_000 + '"'
    uploads_df = uploads(
        spark,
        f"\r\n\n{HEADER}\r\na,b\r\n\r\n \na,b,c,d,e,f,g,surplus",
        f'date,note,{",".join(reversed(FACT_SCHEMA.names))}\nignored,{long_note},g,f,"e,""x""", d ,"",,"a"\n',
        HEADER,
        HEADER.upper() + "\na,b,c,d,e,f,g",
        "",
    )
    expected = [
        (1, "a", "b", None, None, None, None, None),
        (1, " ", None, None, None, None, None, None),
        (1, *"abcdefg"),
        (2, "a", None, None, " d ", 'e,"x"', "f", "g"),
    ]
    assert_same_rows(scan_uploads(warehouse, uploads_df).collect(), expected)
    assert {
        row.file_id for row in warehouse.table("unreadable_uploads").read().collect()
    } == {4, 5}


def test_multi_block_file_preserves_all_rows(spark):
    rows = [sale(product=product_id) for product_id in range(2 * BLOCK_LINES + 1)]
    assert_same_rows(
        parse_uploads_strict(
            uploads(spark, csv_text(FACT_SCHEMA.names, rows))
        ).collect(),
        rows,
    )


def test_each_file_is_fully_loaded_or_quarantined(spark, warehouse):
    invalid_csv = VALID_CSV + "2024-01-01,S-17,1,1,1,1,\n"
    outcomes_df = load_uploads(
        warehouse, uploads(spark, VALID_CSV, invalid_csv, "date\n", HEADER)
    )
    assert sorted(outcomes_df.collect()) == [
        (1, "LOADED", 2, 200, sale()[-1]),
        (2, "BAD_VALUE", 0, 0, None),
        (3, "MISSING_COLUMN", 0, 0, None),
        (4, "LOADED", 0, 0, None),
    ]
    stored_df = warehouse.table("uploaded_sales").read()
    assert (stored_df.schema, stored_df.collect()) == (FACT_SCHEMA, [sale(), sale()])
    rejected = {
        row.file_id: row for row in warehouse.table("refused_uploads").read().collect()
    }
    assert (rejected[2].content, rejected[2].problem) == (
        invalid_csv,
        "store_id does not fit bigint: S-17",
    )
    assert rejected[3].problem.startswith("missing column store_id, product_id")


@pytest.mark.parametrize(
    ("content", "problem"),
    [("", "missing column date"), (VALID_CSV + "soon", "date does not fit")],
)
def test_strict_parsing_fails_on_any_malformed_file(spark, content, problem):
    with pytest.raises(Exception, match=f"upload_2.csv: {problem}"):
        parse_uploads_strict(uploads(spark, VALID_CSV, content)).collect()
