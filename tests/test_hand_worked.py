"""Hand-computed boundary cases that verify query results independently of their reference SQL."""

import pytest

from tests.builders import (
    calendar_rows,
    csv_text,
    day,
    make_timestamp,
    to_decimal,
    sale,
    write_tables,
)
from tests.comparison import assert_same_rows
from tillwatch.cli import discover_queries
from tillwatch.schemas import FACT_SCHEMA


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        name: str,
        sales: list[tuple],
        expected: list[tuple],
        where: str = "true",
        **tables,
    ) -> None:
        input_dir = write_tables(
            tmp_path,
            **{
                "fact_daily_sales": sales,
                "dim_date": calendar_rows(range(90)),
                **tables,
            },
        )
        assert_same_rows(
            discover_queries()[name](spark, input_dir).filter(where).collect(), expected
        )

    return assert_query_result


def test_top_products_breaks_ties_by_lowest_product_id(check):
    sales = [
        sale(product=product_id, amount=amount)
        for product_id, amount in enumerate([5, 5, 10, 20, 20, 40], start=1)
    ]
    ranked = [(6, 40.0), (4, 20.0), (5, 20.0), (3, 10.0), (1, 5.0)]
    expected = [
        (1, "2024-01", rank, product, amount, 1, amount)
        for rank, (product, amount) in enumerate(ranked, 1)
    ]
    check("top_products_per_store", sales, expected)


def test_abc_class_b_starts_at_80_percent_and_class_c_at_95(check):
    sales = [
        sale(product=product_id, amount=amount)
        for product_id, amount in enumerate([80, 15, 5, 0], start=1)
    ]
    check(
        "product_abc",
        sales,
        [(1, 80.0, 1, 80.0, "A"), (2, 15.0, 2, 95.0, "B"), (3, 5.0, 3, 100.0, "C")],
    )


def test_outlier_detection_requires_fourteen_sales(check):
    units = [16, 15, 9, 9, 9, 9, 9, 10, 10, 10, 11, 11, 11, 11]
    sales = [
        sale(offset, product=days, units=count)
        for days in (13, 14)
        for offset, count in enumerate(units[:days])
    ]
    check("robust_sale_outliers", sales, [(day(0), 1, 14, 16, 10.0, 1.0, 0.6745 * 6)])


def test_stockout_requires_three_consecutive_days(check):
    units = {0: 0, 1: 0, 3: 0, 4: None, 5: 0, 6: 0, 7: 0}
    sales = [sale(offset, amount=0, units=count) for offset, count in units.items()] + [
        sale(8, amount=10),
        sale(9, amount=30),
    ]
    check("stockout_runs", sales, [(1, 1, day(5), day(7), 3, 60.0)])


def test_discount_of_exactly_ten_percent_is_not_a_promotion(check):
    sales = [
        sale(0, amount=18, units=2),
        sale(1, amount=40, units=4),
        sale(2, amount=53.99, units=6),
    ]
    check(
        "promotion_uplift",
        sales,
        [(1, 1, 6, 3.0, 6.01, 2.0)],
        dim_product=[(1, "Item", "A", to_decimal(10))],
    )


def test_price_volume_bridge_splits_monthly_change_into_four_effects(check):
    sales = [
        sale(0, amount=20, units=2),
        sale(31, amount=36, units=3),
        sale(0, 1, 2, 7),
        sale(31, 1, 3, 5),
    ]
    check("price_volume_bridge", sales, [("2024-02", 41.0, 27.0, 10.0, 6.0, 5.0, -7.0)])


def test_sale_loaded_at_six_am_cutoff_is_not_late(check):
    sales = [
        sale(0, hours=30),
        sale(0, hours=99),
        sale(1, hours=30.25),
        sale(2, hours=23),
    ]
    check("load_lateness", sales, [(1, 3, 1, 21_600, 22_500, 22_500)])


def test_revenue_cube_distinguishes_null_region_from_subtotal(check):
    tables = {
        "dim_store": [(1, None, None, None, None)] * 2,
        "dim_product": [(1, None, "A", None)],
    }
    expected = [(grouping_id, None, None, None, 200.0, 2, 1) for grouping_id in (5, 7)]
    check(
        "revenue_cube",
        [sale()],
        expected,
        "month IS NULL AND category IS NULL",
        **tables,
    )


def test_deviation_equal_to_threshold_is_not_flagged(check):
    reviews = [
        (1, 1, day(1), "NONE", make_timestamp(5)),
        (2, 1, day(1), "PROMOTION", make_timestamp(6)),
    ]
    expected = [(7, 7, 1, 0, 1, 0, 0), (7, 10, 0, 0, 0, 1, 0)]
    predicate = "window_rows = 7 AND threshold_pct IN (7, 10)"
    check(
        "threshold_sweep",
        [sale(0, amount=90), sale(1, amount=110)],
        expected,
        predicate,
        store_day_reviews=reviews,
    )


def test_file_with_previously_uploaded_content_is_flagged_as_resent(check):
    files = [
        (1, "a.csv", make_timestamp(2), "same"),
        (2, "b.csv", make_timestamp(1), "same"),
        (3, "b.csv", make_timestamp(3), "same "),
    ]
    check(
        "resent_uploads",
        [],
        [(1, "a.csv", make_timestamp(2), 2, make_timestamp(1))],
        sales_csv_files=files,
    )


def test_uploads_are_reconciled_against_latest_version_in_extract(check):
    files = [
        (
            1,
            "a.csv",
            make_timestamp(9),
            csv_text(FACT_SCHEMA.names, [sale(0), sale(1), sale(2)]),
        )
    ]
    sales = [sale(0), sale(1), sale(1, amount=70, hours=99), sale(2, store=2), sale(3)]
    check(
        "upload_reconciliation",
        sales,
        [(1, 1, 1, 1, 300.0, 170.0)],
        sales_csv_files=files,
    )


def test_spellings_are_normalized_before_choosing_dimension_label(check):
    regions = [
        (1, "North"),
        (1, "north "),
        (1, "East"),
        (2, "North"),
        (3, "NORTH"),
        (4, None),
        (None, "West"),
    ]
    expected = [
        (1, "North", 3, "MERGED", 100.0),
        (2, "North", 1, "NONE", 0.0),
        (3, "North", 1, "RESPELLED", 0.0),
    ]
    expected += [(4, None, 1, "NONE", 0.0), (5, None, 0, "ADDED", 100.0)]
    sales = [sale(store=store, product=None) for store in (1, 5, None)]
    stores = [(store, None, region, None, None) for store, region in regions]
    check(
        "conform_dimensions",
        sales,
        [("store", *row) for row in expected],
        dim_store=stores,
    )
