"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import integer_divide
from tillwatch.operators.dedup import get_latest_versions, sale_key_hash
from tillwatch.operators.skew import join_null_safe, apply_per_group, with_running_sums
from tillwatch.schemas import FACT_COLUMNS
from tillwatch.session import materialize

_BAND_BITS = 10


def sample_per_store(fact: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each store's ``n`` deduplicated sales and add a sampling ``weight``.

    Sales are ranked by a seeded hash of their key, and the lowest hashes are selected. The sample is
    independent of row order and partitioning, and a recomputed task selects the same rows.
    """
    store_window = Window.partitionBy("store_id")
    order_cols = ["ticket", "date", "product_id"]
    sample_size = integer_divide(F.col("population") + (one_in - 1), F.lit(one_in))

    def deduplicate_and_hash(df: DataFrame) -> DataFrame:
        return get_latest_versions(df).withColumn("ticket", sale_key_hash(seed))

    def select_sample(ranked: DataFrame) -> DataFrame:
        sampled = ranked.filter(ranked.sales_before < sample_size)
        return sampled.select(
            *FACT_COLUMNS, (ranked.population / sample_size).alias("weight")
        )

    def sample_unskewed(df: DataFrame) -> DataFrame:
        rank_window = store_window.orderBy(*order_cols)
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank_exprs = {
            "sales_before": F.row_number().over(rank_window) - 1,
            "population": F.count("*").over(unbounded_window),
        }
        return select_sample(deduplicate_and_hash(df).withColumns(rank_exprs))

    def sample_skewed(df: DataFrame) -> DataFrame:
        # Use a histogram of hashes to find the sample's cutoff bucket, so later buckets need no ranking.
        sales = deduplicate_and_hash(df).withColumn(
            "band", F.shiftright("ticket", 64 - _BAND_BITS)
        )
        count_exprs = {
            "population": F.sum("count").over(store_window),
            "reached": F.sum("count").over(store_window.orderBy("band")),
        }
        buckets = (
            sales.groupBy("store_id", "band")
            .count()
            .withColumns(count_exprs)
            .filter(F.col("reached") >= sample_size)
        )
        cutoffs = buckets.groupBy("store_id", "population").agg(
            F.min("band").alias("last_band")
        )
        # Safe to broadcast: there is one row per skewed store, and apply_per_group bounds their number.
        candidates = join_null_safe(sales, F.broadcast(cutoffs), ["store_id"]).filter(
            F.col("band") <= F.col("last_band")
        )
        return select_sample(
            with_running_sums(
                materialize(candidates), ["store_id"], order_cols, sales=F.lit(1)
            )
        )

    return apply_per_group(fact, ["store_id"], sample_unskewed, sample_skewed)
