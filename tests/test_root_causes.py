"""Check that root cause analysis identifies anomalies injected into otherwise constant sales data."""

from collections import defaultdict

import pytest

from tests.builders import calendar, day, fact, to_decimal, sale
from tillwatch.operators.attribution import find_root_causes
from tillwatch.schemas import PRODUCTS_SCHEMA, STORES_SCHEMA
from tillwatch.session import create_literal_df

# Maps a day offset to a function returning the sales multiplier for a store and product.
EVENTS = {
    10: lambda store, product: 9 if store == 5 else 1,
    20: lambda store, product: 0 if store // 10 == 2 else 1,
    30: lambda store, product: 5 if product == 3 else 1,
    40: lambda store, product: 6 if store in (1, 38) else 1,
    50: lambda store, product: 5 if store == 0 or product == 7 else 1,
    60: lambda store, product: 1.2,
}


def run_root_cause_search(
    spark, events, store_count=40, region_size=20
) -> tuple[dict, dict]:
    """Return the root causes for each anomalous day and the percentage of its deviation they explain."""
    sales = [
        sale(offset, store, product, amount=10 * factor)
        for offset in range(max(events) + 1)
        for store in range(store_count)
        for product in range(12)
        if (factor := events[offset](store, product) if offset in events else 1)
    ]
    dim_store_ids = [*range(store_count - 1), 5]
    stores = [
        (store, None, f"region {store // region_size}", f"city {store // 10}", None)
        for store in dim_store_ids
    ]
    products = [
        (product, None, f"category {product % 2}", to_decimal(1))
        for product in range(12)
    ]
    dimensions = create_literal_df(spark, stores, STORES_SCHEMA), create_literal_df(
        spark, products, PRODUCTS_SCHEMA
    )
    causes_df = find_root_causes(fact(spark, sales), calendar(spark), *dimensions)

    causes, explained_pct = defaultdict(list), {}
    for row in sorted(causes_df.collect()):
        causes[row.sale_date, row.anomaly_type].append((row.slicing, row.slice))
        explained_pct[row.sale_date] = row.cumulative_pct
        assert row.contribution == pytest.approx(row.sales - row.baseline)
    return causes, explained_pct


def test_large_and_scattered_events_are_not_classified_as_chain_wide(spark):
    scattered_stores = range(3, 91, 11)
    events = {
        10: lambda store, product: 1.5 if store < 70 else 1,
        20: lambda store, product: 4 if store in scattered_stores else 1,
        30: lambda store, product: 2 if store % 10 < 3 else 1,
        40: lambda store, product: 12 if store == 4 else 1.1,
        50: lambda store, product: 0.8,
    }
    causes, explained_pct = run_root_cause_search(
        spark, events, store_count=100, region_size=70
    )
    assert causes == {
        (day(10), "SPIKE"): [("region", "region 0")],
        (day(20), "SPIKE"): [("store_id", str(store)) for store in scattered_stores],
        (day(30), "SPIKE"): [("unexplained", "all other sales")],
        (day(40), "SPIKE"): [("store_id", "4"), ("chain", "all other sales")],
        (day(50), "DROP"): [("chain", "all other sales")],
    }
    assert list(explained_pct.values()) == pytest.approx([100] * len(events))


def test_identifies_root_causes_of_injected_events(spark):
    causes, explained_pct = run_root_cause_search(spark, EVENTS)
    assert causes == {
        (day(10), "SPIKE"): [("store_id", "5")],
        (day(20), "DROP"): [("city", "city 2")],
        (day(30), "SPIKE"): [("product_id", "3")],
        (day(40), "SPIKE"): [("store_id", "1"), ("store_id", "38")],
        (day(50), "SPIKE"): [("product_id", "7"), ("store_id", "0")],
        (day(60), "SPIKE"): [("chain", "all other sales")],
    }
    assert list(explained_pct.values()) == pytest.approx([100] * len(EVENTS))
