"""Builders for small test tables. All values, including the invalid ones, are synthetic."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.session import create_literal_df

TABLES = {
    **schemas.STAR_SCHEMA,
    "fact_sales_increment": schemas.DELIVERIES_SCHEMA,
    "sales_csv_files": schemas.UPLOADS_SCHEMA,
    "data_load_log": schemas.LOAD_LOG_SCHEMA,
    "store_day_reviews": schemas.REVIEWS_SCHEMA,
}

HEADER = ",".join(schemas.FACT_COLUMNS)


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_timestamp(day_offset: int, hours: float = 0) -> datetime:
    return datetime.combine(day(day_offset), time()) + timedelta(hours=hours)


def to_decimal(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def sale(
    day_offset: int | None = 0,
    store=1,
    product=1,
    amount=100,
    units=1,
    transactions=1,
    hours: float | None = 25,
):
    """Build a fact row for ``day_offset``, with a load timestamp ``hours`` after the start of that day."""
    loaded_at = None if hours is None else make_timestamp(day_offset or 0, hours)
    return (
        None if day_offset is None else day(day_offset),
        store,
        product,
        units,
        to_decimal(amount),
        transactions,
        loaded_at,
    )


def calendar_rows(day_offsets: Sequence[int]) -> list[tuple]:
    return [(dt, dt.year, dt.month, dt.day, f"{dt:%A}") for dt in map(day, day_offsets)]


def fact(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, schemas.FACT_SCHEMA)


def calendar(spark: SparkSession, day_offsets: Sequence[int] = range(120)) -> DataFrame:
    return create_literal_df(spark, calendar_rows(day_offsets), schemas.CALENDAR_SCHEMA)


def totals(
    spark: SparkSession, sales_by_store: dict[int, dict[int, object]]
) -> DataFrame:
    """Create a DataFrame of daily sales per store from ``{store: {day offset: amount}}``."""
    rows = [
        (store, day(offset), to_decimal(amount))
        for store, sales in sales_by_store.items()
        for offset, amount in sales.items()
    ]
    return create_literal_df(
        spark, rows, "store_id bigint, sale_date date, daily_sales decimal(22,2)"
    )


def uploads(spark: SparkSession, *contents: str) -> DataFrame:
    files = [
        (file_id, f"upload_{file_id}.csv", make_timestamp(1), text)
        for file_id, text in enumerate(contents, start=1)
    ]
    return create_literal_df(spark, files, schemas.UPLOADS_SCHEMA)


def write_parquet(path: Path, rows: Sequence[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def csv_text(header: Sequence[str], rows: Sequence[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, refunds, date gaps, and skew on one store and one sale key."""
    rng = random.Random(seed)

    def inject_nulls(row: tuple, null_rate: float) -> tuple:
        return tuple(None if rng.random() < null_rate else value for value in row)

    def generate_sale(offset: int, store: int, product: int) -> tuple:
        units = (
            0
            if (offset + 5 * product) % 23 < 4
            else rng.choice([1, 2, 2, 3, 3, 4, 5, 40])
        )
        amount = (
            units
            * rng.choice([10, 10, 10, 9, 8.99, 7])
            * (2 if store == 2 and offset > 45 else 1)
        )
        sign = -1 if store == 6 or rng.random() < 0.02 else 1
        hours = rng.choice(
            [25, 25.5, 26.0003, 26.5, 30, 30.0001, 23.9999, 49, 60, 24 * 33]
        )
        return sale(
            offset,
            store,
            product,
            sign * amount,
            units,
            rng.choice([0, 1, 2, 3]),
            hours + 48 * (offset % 17 == 3),
        )

    def generate_sales(day_offsets: Sequence[int], null_rate: float) -> list[tuple]:
        return [
            inject_nulls(generate_sale(offset, store, product), null_rate)
            for offset in day_offsets
            for store in range(1, 9)
            if offset % 29 != 11
            and rng.random() < 0.9
            and not (store == 7 and offset > 60)
            and not (store == 8 and offset < 70)
            for product in range(1, 8 if store == 1 else 2 + store % 2)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
        ]

    history = generate_sales([-400, *range(-3, 92), 500], 0.02) + [
        generate_sale(40, 3, 1) for _ in range(300)
    ]
    history += [(date(24, 3, 1), *sale()[1:-1], datetime.min), (date.max, *sale()[1:])]
    history += rng.choices(history, k=100)
    rng.shuffle(history)

    valid_rows = [
        row
        for row in {
            row[:3]: row for row in generate_sales([20, 68, 90, 92, 93], 0)
        }.values()
        if row[4] >= 0
    ]
    deliveries = [
        valid_rows[::2],
        generate_sales([50, 94], 0.1),
        valid_rows[::3],
        valid_rows[:9] * 2,
        [sale(95, amount=-1)],
        history[:40],
    ]

    stores = [
        (1, "Web", "North", "Ash", day(-900)),
        (2, 'The "Big",\r\none', "North", "Ash", day(0)),
    ]
    stores += [
        (3, "Three", "north ", "Elm", day(-1)),
        (3, "Three", "South", "Ash", day(40)),
        stores[0],
    ]
    stores += [
        (4, " Füñf 𝄞 ", None, "Elm", None),
        (5, "", "South", None, day(-5)),
        (None, "Lost", "West", "Oak", None),
    ]
    stores += [
        (6, "Six", "West", "Oak", day(-9)),
        (6, "Six", "West", "Elm", day(-9)),
        (9, "Idle", "East", "Oak", None),
    ]
    products = [
        (product_id, "Item", category, to_decimal(10))
        for product_id, category in zip((1, 2, 2, 3, None), "BAABA")
    ]
    products += [
        (3, "Item", "b", to_decimal(9)),
        (4, None, None, to_decimal(0)),
        (5, "Item", "A", None),
    ]
    products += [(6, "Item", None, to_decimal(10))]
    dates = calendar_rows(
        [offset for offset in range(100) if offset != 33] + [5, 31, 31]
    )
    dates += [
        (day(9), 2024, 1, 10, None),
        (day(12), 2024, 1, 13, "Holiday"),
        (None, None, None, None, "Monday"),
    ]

    statuses = ["SUCCESS"] * 4 + ["FAILED: no\nfile", "success"]
    causes = ["NONE", "NONE", "PROMOTION", "OUTAGE", "none", None]
    return {
        "fact_daily_sales": history,
        "fact_sales_increment": [
            (*row, day(96 + i)) for i, rows in enumerate(deliveries) for row in rows
        ],
        "dim_store": stores,
        "dim_product": products,
        "dim_date": dates,
        "sales_csv_files": [
            (
                file_id,
                f"upload_{file_id % 25}.csv",
                make_timestamp(file_id),
                _generate_dirty_csv(seed + file_id % 30, history),
            )
            for file_id in range(40)
        ],
        "data_load_log": [
            (
                rng.choice(["fact_daily_sales", "dim_date"]),
                make_timestamp(offset, rng.choice([6, 7])),
                rng.randrange(5),
                status,
            )
            for offset in rng.choices(range(40), k=70)
            for status in rng.choices(statuses)
        ],
        "store_day_reviews": [
            (
                review_id,
                rng.randrange(1, 10),
                day(rng.randrange(95)),
                rng.choice(causes),
                make_timestamp(99),
            )
            for review_id in range(200)
        ],
    }


def _generate_dirty_csv(seed: int, sales: list[tuple]) -> str:
    rng = random.Random(seed)
    columns = rng.sample([*schemas.FACT_COLUMNS, "note"], k=rng.choice([8, 8, 8, 8, 7]))
    columns = ["net_sales"] * (rng.random() < 0.2) + columns
    edge_case_values = [
        "n/a",
        "NaN",
        "1,204.50",
        " 7 ",
        "1e2",
        "99999999999",
        "-0.005",
        " ",
        "2024-02-30",
        "+3",
        "",
    ]
    lines = []
    for row in rng.sample(sales, k=rng.randrange(6)):
        values = dict(zip(schemas.FACT_COLUMNS, row), note='say "hi", twice')
        fields = [
            rng.choice(edge_case_values) if rng.random() < 0.04 else values[column]
            for column in columns
        ]
        lines += [
            rng.choice([fields, fields, fields[:4], [*fields, "surplus"]]),
            *[[]] * (rng.random() < 0.2),
        ]
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    return csv_text(
        columns, lines, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
