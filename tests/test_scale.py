"""Test the physical plan properties that queries need to run at scale."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import fact, sale
from tillwatch.cli import discover_queries
from tillwatch.operators import skew
from tillwatch.operators.history import sale_versions
from tillwatch.operators.loads import (
    compute_arrival_lags,
    hourly_quality,
    extract_quality_flags,
)
from tillwatch.operators.quality import build_gate_report, with_reject_reason
from tillwatch.operators.skew import (
    HOT_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    with_running_sums,
)
from tillwatch.session import create_literal_df
from tillwatch.sources.inputs import InputTables


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def create_multi_store_sales(spark, store_count: int) -> DataFrame:
    """Create 100 distinct sales per store, all loaded one hour after the sale date ends."""
    df = spark.range(100 * store_count).crossJoin(F.broadcast(fact(spark, [sale()])))
    return df.withColumns({"store_id": df.id % store_count, "product_id": df.id}).drop(
        "id"
    )


def count_pre_aggregation_partitions(df: DataFrame, capsys) -> int:
    """Return the partition count of the repartition preceding the per-key aggregation, or 0 if there is none."""
    df.explain()
    match = re.search(
        r"HashAggregate.*product_id.*\n.*Exchange .* (\d+)\), REPARTITION",
        capsys.readouterr().out,
    )
    return int(match[1]) if match else 0


@pytest.mark.parametrize(
    "name",
    [
        "store_anomalies",
        "anomaly_episodes",
        "store_product_anomalies",
        "robust_sale_outliers",
        "stockout_runs",
    ],
)
def test_deduplication_and_analysis_share_one_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["store_performance", "category_sales", "revenue_cube", "promotion_uplift"]
)
def test_unbounded_dimensions_are_not_force_broadcast(plan_of, set_conf, name):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search("Broadcast|Cartesian|EvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["store_performance", "category_sales", "region_sales", "approx_best_sellers"],
)
def test_simple_aggregations_scan_fact_once_without_skew_probe_or_python_udfs(
    plan_of, name
):
    with mock.patch.object(
        skew, "_hot_fingerprints", side_effect=AssertionError("probed")
    ):
        plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[date", plan)) == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )


def test_queries_on_same_input_reuse_skew_probe(plan_of):
    plan_of("store_anomalies")
    with mock.patch.object(skew, "_probe", side_effect=AssertionError("probed again")):
        plan_of("anomaly_episodes")


def test_extract_is_filtered_to_uploaded_store_days_before_shuffle(plan_of):
    join_subplan = plan_of("upload_reconciliation").partition("LeftSemi")[2]
    assert (
        join_subplan and "Exchange" not in join_subplan.partition("FileScan parquet")[0]
    )


def test_salt_count_scales_with_input_size_up_to_shuffle_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2000)
    assert [
        skew.salt_count(spark.range(size), spark.range(1000))
        for size in (10, 10**6, 10**12)
    ] == [16, 99, 2000]


@pytest.mark.usefixtures("as_if_large")
def test_versions_of_hot_key_are_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 8)
    set_conf(HOT_GROUP_ROWS_SETTING, 1000)
    versions_df = sale_versions(fact(spark, [sale(hours=i) for i in range(4000)]))
    assert max_partition_share(versions_df) < 0.25
    assert sorted(row.version_no for row in versions_df.collect()) == list(
        range(1, 4001)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, messy_dir, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 8)
    inputs = InputTables(spark, messy_dir)
    duplicates_df = fact(spark, [sale()] * 4000).repartition(32)
    assert (
        max_partition_share(
            with_reject_reason(
                duplicates_df, inputs.calendar, inputs.stores, inputs.products
            )
        )
        < 0.4
    )


@pytest.mark.usefixtures("as_if_large")
def test_partitioned_running_sums_match_direct_sums(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), rng.randrange(40), rng.randrange(-5, 20))
        for _ in range(300)
    ]
    df = create_literal_df(spark, rows, "team int, place int, points int")
    actual = with_running_sums(
        df, ["team"], [F.desc("place")], points=F.col("points")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        team_rows = [
            (place, points) for team, place, points in rows if team == row.team
        ]
        assert row.points_before == sum(
            points for place, points in team_rows if place > row.place
        )
        assert row.points_total == sum(points for _, points in team_rows)


def test_arrival_lag_partition_count_scales_with_input_size(spark, set_conf):
    set_conf(TASK_ROWS_SETTING, 1000)
    lags_df = compute_arrival_lags(create_multi_store_sales(spark, 300))
    assert lags_df.rdd.getNumPartitions() > 20
    assert sorted(lags_df.collect()) == [
        (store, 100, 0, 3600, 3600, 3600) for store in range(300)
    ]


def test_hourly_quality_counts_keys_in_bounded_partitions(spark, set_conf, capsys):
    set_conf(TASK_ROWS_SETTING, 1000)
    hourly_df = hourly_quality(
        extract_quality_flags(
            create_multi_store_sales(spark, 300).union(fact(spark, [sale(units=-1)]))
        )
    )
    assert count_pre_aggregation_partitions(hourly_df, capsys) > 20
    assert [row[1:] for row in hourly_df.collect()] == [(30_001, 0, 1, 1, False)]


def test_quality_gate_counts_keys_in_bounded_partitions(spark, set_conf, capsys):
    set_conf(TASK_ROWS_SETTING, 1000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    report_df = build_gate_report(
        create_multi_store_sales(spark, 300).union(
            fact(spark, [sale(store=None)] * 20_000)
        )
    )
    assert count_pre_aggregation_partitions(report_df, capsys) > 20
    observed = dict(report_df.select("check_name", "observed").collect())
    assert (
        observed["row_count"],
        observed["null_store_id"],
        observed["duplicate_rate"],
    ) == (50_000, 20_000, 39.998)
