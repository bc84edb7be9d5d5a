import pytest
from pyspark.sql import functions as F

from tests.builders import fact, sale
from tests.comparison import assert_same_rows
from tillwatch.jobs.transform import rebuild_clean
from tillwatch.operators import dedup
from tillwatch.operators.dedup import (
    get_latest_measures,
    get_latest_versions,
    find_merge_candidates,
    drop_superseded_versions,
)
from tillwatch.schemas import SALE_KEY
from tillwatch.sources.inputs import InputTables


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        pytest.param(sale(amount=1, hours=26), sale(amount=9), id="later load"),
        pytest.param(
            sale(amount=9), sale(amount=1, units=5), id="tied load, greater sales"
        ),
        pytest.param(
            sale(units=2), sale(units=1, transactions=9), id="then greater units"
        ),
        pytest.param(
            sale(transactions=0), sale(transactions=None), id="null is lowest"
        ),
        pytest.param(
            sale(amount=1), sale(amount=9, hours=None), id="no load time is oldest"
        ),
        pytest.param(
            sale(amount=None, hours=26), sale(), id="versions are never mixed"
        ),
        pytest.param(
            sale(None, None, None, hours=26),
            sale(None, None, None),
            id="null keys are equal",
        ),
    ],
)
def test_version_precedence(spark, winner, loser):
    assert get_latest_versions(
        fact(spark, [loser, winner, winner, loser]).repartition(3)
    ).collect() == [winner]


def test_null_load_time_can_rank_as_latest(spark):
    raw_df = fact(spark, [sale(amount=9), sale(amount=1, hours=None)])
    assert get_latest_versions(raw_df, null_load_time_wins=True).collect() == [
        sale(amount=1, hours=None)
    ]


def test_deduplication_is_idempotent_and_order_independent(spark, messy_dir):
    raw_df = InputTables(spark, messy_dir).fact
    assert_same_rows(
        get_latest_versions(get_latest_versions(raw_df.repartition(5))).collect(),
        get_latest_versions(raw_df).collect(),
    )


@pytest.mark.parametrize("measure", ["net_sales", "units_sold", "transaction_count"])
def test_latest_measures_match_latest_versions(spark, messy_dir, measure):
    raw_df = InputTables(spark, messy_dir).fact
    assert_same_rows(
        get_latest_measures(raw_df, measure).collect(),
        get_latest_versions(raw_df).select(*SALE_KEY, measure).collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_rebuild_shuffles_only_duplicate_keys(spark, warehouse):
    unique_rows = [sale(product=product_id) for product_id in range(200)]
    correction = sale(40, amount=5, hours=99)
    clean_df = rebuild_clean(
        warehouse, fact(spark, [sale(40), *unique_rows, correction, correction])
    )
    assert_same_rows(clean_df.collect(), [*unique_rows, correction])
    january_df = warehouse.clean.read({unique_rows[0][0]})
    assert len(january_df.inputFiles()) == 1 and january_df.collect() == unique_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("word_bits", [0, 4, 20])
def test_saturated_bloom_filter_does_not_change_results(
    spark, messy_dir, monkeypatch, word_bits
):
    monkeypatch.setattr(dedup, "_WORD_BITS", word_bits)
    raw_df = InputTables(spark, messy_dir).fact.union(
        fact(spark, [sale(None, None, None)] * 400)
    )
    assert_same_rows(
        drop_superseded_versions(raw_df).collect(),
        get_latest_versions(raw_df).collect(),
    )


@pytest.mark.parametrize("repeats", [500, 3000, 8000])
def test_false_positive_rate_stays_bounded_as_duplicates_grow(
    spark, monkeypatch, repeats
):
    # Shrink the filter so that thousands of duplicates give the same load factor as tens of millions at full size.
    monkeypatch.setattr(dedup, "_WORD_BITS", 8)
    products_df = (
        spark.range(repeats + 50_000).union(spark.range(repeats)).toDF("product_id")
    )
    unique_df, candidates_df = dedup.split_duplicate_candidates(
        products_df.crossJoin(F.broadcast(fact(spark, [sale()]).drop("product_id")))
    )
    false_positives = candidates_df.filter(F.col("product_id") >= repeats).count()
    assert false_positives < 250
    assert (unique_df.count(), candidates_df.count()) == (
        50_000 - false_positives,
        2 * repeats + false_positives,
    )


def test_merge_candidates_are_found_regardless_of_id_integer_width(spark):
    matching_rows = [sale(), sale(None, None, None)]
    other_rows = [sale(product=product_id) for product_id in range(2, 99)]
    incoming_df = fact(spark, [*matching_rows, sale(5)]).withColumn(
        "store_id", F.col("store_id").cast("int")
    )
    assert_same_rows(
        find_merge_candidates(
            fact(spark, matching_rows + other_rows), incoming_df
        ).collect(),
        matching_rows,
    )
