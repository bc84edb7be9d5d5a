"""Test approximate aggregations and sampling against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import variance

import pytest

from tests.builders import fact, sale
from tests.comparison import assert_same_rows, run_sql
from tillwatch.operators.estimates import find_heavy_hitters
from tillwatch.operators.sampling import sample_per_store
from tillwatch.plans import estimates
from tillwatch.plans.shared_sql import CLEAN, MONTH
from tillwatch.sources.inputs import InputTables

SOLD_ROWS_SQL = f"(SELECT *, {MONTH} AS month FROM {CLEAN} WHERE date IS NOT NULL AND product_id IS NOT NULL AND units_sold > 0)"


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_results(
    actual: list, data_dir: str, sql: str, key_length: int
) -> list[tuple]:
    """Pair each result row with the exact SQL values for its key, asserting that the keys match one to one."""
    exact = {row[:key_length]: row[key_length:] for row in run_sql(data_dir, sql)[1]}
    assert Counter(row[:key_length] for row in actual) == Counter(exact.keys())
    return [(row, *exact[row[:key_length]]) for row in actual]


def test_duplicate_rates(spark, data_dir):
    counts_sql = (
        "count(*), count(DISTINCT (date, store_id, product_id)) FROM fact_daily_sales"
    )
    sql = (
        f"SELECT {MONTH}, {counts_sql} GROUP BY 1 UNION ALL SELECT 'ALL', {counts_sql}"
    )
    for row, row_count, key_count in pair_with_exact_results(
        estimates.approx_duplicate_rate(spark, data_dir).collect(), data_dir, sql, 1
    ):
        assert row.approx_keys <= row.row_count == row_count
        assert row.approx_keys == pytest.approx(key_count, rel=0.02, abs=2)
        assert row.approx_duplicate_pct == pytest.approx(
            100 * (row_count - row.approx_keys) / row_count
        )


def test_sale_quantiles(spark, data_dir):
    sql = f"""SELECT category, {MONTH}, list(net_sales::DOUBLE ORDER BY net_sales)
        FROM {CLEAN} JOIN dim_product USING (product_id)
        WHERE date IS NOT NULL AND net_sales IS NOT NULL GROUP BY 1, 2"""
    for row, amounts in pair_with_exact_results(
        estimates.approx_sale_quantiles(spark, data_dir).collect(), data_dir, sql, 2
    ):
        count = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert row.row_count == count
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert (
                bisect_left(amounts, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(amounts, value) + tolerance
            )


def test_assortment(spark, data_dir):
    sql = f"""SELECT ['region_month', 'region', 'month', 'all'][grouping(region, month) + 1], region, month,
        count(DISTINCT product_id) FROM {SOLD_ROWS_SQL} JOIN dim_store USING (store_id) GROUP BY CUBE (region, month)"""
    for row, product_count in pair_with_exact_results(
        estimates.approx_assortment(spark, data_dir).collect(), data_dir, sql, 3
    ):
        assert row.approx_products == pytest.approx(product_count, rel=0.05, abs=2)


def assert_heavy_hitters(actual: list, exact: list[tuple]) -> None:
    reported = {(row.month, row.product_id): row for row in actual}
    assert len(reported) == len(actual) > 0
    for month, product_id, units, month_units in exact:
        if row := reported.pop((month, product_id), None):
            assert units >= 0.004 * month_units and row.month_units == month_units
            assert abs(row.approx_units - units) <= 0.001 * month_units
        else:
            assert units < 0.005 * month_units
    assert not reported


def test_best_sellers(spark, data_dir):
    sql = f"""SELECT month, product_id, sum(units_sold), sum(sum(units_sold)) OVER (PARTITION BY month)
        FROM {SOLD_ROWS_SQL} GROUP BY 1, 2"""
    assert_heavy_hitters(
        estimates.approx_best_sellers(spark, data_dir).collect(),
        run_sql(data_dir, sql)[1],
    )


def test_best_sellers_with_high_product_cardinality(spark):
    product_ids = [
        *range(100, 40_000),
        *(product_id for product_id in range(60) for _ in range(150 + 4 * product_id)),
    ]
    random.Random(0).shuffle(product_ids)
    sales_df = fact(
        spark,
        [
            sale(0, store_id, product_id)
            for store_id, product_id in enumerate(product_ids)
        ],
    ).repartition(2)
    exact = [
        ("2024-01", product_id, units, len(product_ids))
        for product_id, units in Counter(product_ids).items()
    ]
    assert_heavy_hitters(find_heavy_hitters(sales_df).collect(), exact)


def test_audit_sample_has_exact_stratum_sizes_and_estimates_revenue(spark, data_dir):
    rows_by_store = defaultdict(list)
    for row in run_sql(data_dir, f"SELECT * FROM {CLEAN}")[1]:
        rows_by_store[row[1]].append(row)
    sample = estimates.audit_sample(spark, data_dir).collect()

    error = error_variance = 0
    for store_id, rows in rows_by_store.items():
        store_sample, row_count, sample_size = (
            [row for row in sample if row.store_id == store_id],
            len(rows),
            math.ceil(len(rows) / 100),
        )
        assert (
            len(store_sample)
            == len({row[:7] for row in store_sample} & set(rows))
            == sample_size
        )
        assert {row.weight for row in store_sample} == {row_count / sample_size}
        amounts = [float(row[4] or 0) for row in rows]
        error += sum(
            row.weight * float(row.net_sales or 0) for row in store_sample
        ) - sum(amounts)
        error_variance += (
            row_count * (row_count - sample_size) / sample_size * variance(amounts)
        )
    assert abs(error) <= 5 * math.sqrt(error_variance)


def test_audit_sample_is_independent_of_row_order_and_execution_path(
    spark, messy_dir, request
):
    raw_df = InputTables(spark, messy_dir).fact
    sample = sample_per_store(raw_df, one_in=10).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        sample_per_store(raw_df.repartition(5), one_in=10).collect(), sample
    )
