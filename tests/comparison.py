"""Compare query results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Doubles use a tolerance because summation order can vary."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)
