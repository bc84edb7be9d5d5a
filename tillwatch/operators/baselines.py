"""Store baselines that are robust to outliers and level shifts, both of which distort a trailing mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import from_cents, to_cents
from tillwatch.functions.scoring import DROP, NORMAL, SPIKE, THRESHOLD_PCT
from tillwatch.functions.series import (
    sigma_clipped_mean,
    damped_baselines,
    detect_level_segments,
)


def _collect_store_series(totals: DataFrame) -> DataFrame:
    """Collect each store's ``dates`` and ``cents`` into date-ordered arrays, bounded by the calendar's length."""
    series = F.sort_array(
        F.collect_list(
            F.struct("sale_date", to_cents(totals.daily_sales).alias("cents"))
        )
    )
    stores = totals.groupBy("store_id").agg(series.alias("days"))
    return stores.select(
        "store_id",
        stores.days.sale_date.alias("dates"),
        stores.days.cents.alias("cents"),
    )


def compute_clipped_baselines(totals: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute the mean and spread of each store's daily revenue after sigma-clipping outliers."""
    stores = _collect_store_series(totals).withColumn(
        "clipped", sigma_clipped_mean(F.col("cents"), sigmas)
    )
    return stores.select(
        "store_id", F.size("cents").cast("long").alias("days_count"), "clipped.*"
    )


def score_against_smoothed(
    totals: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Score positive totals against a damped running baseline that is robust to spikes."""
    band = threshold_pct / 100
    stores = _collect_store_series(totals.filter(totals.daily_sales > 0))
    days = stores.withColumn("baseline", damped_baselines(stores.cents, band)).select(
        "store_id", F.inline(F.arrays_zip("dates", "cents", "baseline"))
    )
    sales = days.cents / 100
    label = F.when(sales > (1 + band) * days.baseline, SPIKE).when(
        sales < (1 - band) * days.baseline, DROP
    )
    return days.select(
        "store_id",
        days.dates.alias("sale_date"),
        from_cents(days.cents).alias("daily_sales"),
        "baseline",
        label.otherwise(NORMAL).alias("anomaly_type"),
    )


def split_at_level_shifts(
    totals: DataFrame, min_days: int = 14, min_shift_pct: int = 15
) -> DataFrame:
    """Split each store's revenue history at sustained level shifts, returning one row per segment."""
    stores = _collect_store_series(totals).withColumn(
        "segments", detect_level_segments(F.col("cents"), min_days, min_shift_pct)
    )
    segments = stores.select("store_id", "dates", F.inline("segments"))
    start_index = F.col("first")
    days_count = F.col("days_count")
    return segments.select(
        "store_id",
        segments.dates[start_index].alias("start_date"),
        segments.dates[start_index + days_count - 1].alias("end_date"),
        "days_count",
        "mean_sales",
    )
