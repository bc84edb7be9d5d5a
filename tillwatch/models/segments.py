"""Cluster stores into segments with similar weekly seasonality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import ratio
from tillwatch.models.layout import repartition_deterministically
from tillwatch.session import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# K-means occasionally produces an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(10)


def build_weekly_profiles(totals: DataFrame) -> DataFrame:
    """Normalize each weekday's mean revenue by the average of all seven, for stores with sales on every weekday."""
    weekday = F.weekday("sale_date")
    mean_exprs = [
        ratio(
            F.sum(F.when(weekday == weekday_index, totals.daily_sales)),
            F.count_if(weekday == weekday_index),
        ).alias(name)
        for weekday_index, name in enumerate(WEEKDAYS)
    ]
    weekday_means = (
        totals.filter(totals.daily_sales > 0)
        .groupBy("store_id")
        .agg(*mean_exprs)
        .dropna()
    )
    store_mean = sum(weekday_means[name] for name in WEEKDAYS) / len(WEEKDAYS)
    return weekday_means.withColumns(
        {name: weekday_means[name] / store_mean for name in WEEKDAYS}
    )


def assign_segments(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add ``segment``, a k-means cluster id, to ``build_weekly_profiles`` output. The result is deterministic."""
    profiles = materialize(profiles)
    num_stores, num_distinct_profiles = profiles.agg(
        F.count("*"), F.count_distinct(*WEEKDAYS)
    ).first()
    num_clusters = min(num_segments, num_distinct_profiles)
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(WEEKDAYS), outputCol="features")
    features = assembler.transform(
        repartition_deterministically(profiles, ["store_id"], num_stores)
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=100,
            predictionCol="segment",
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features).drop("features")
    raise ValueError(
        f"K-means cannot tell {num_clusters} groups of weekly profiles apart; ask for fewer segments."
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return the store count and mean weekly profile for each segment."""
    mean_exprs = [F.avg(name).alias(name) for name in WEEKDAYS]
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("stores"), *mean_exprs
    )
