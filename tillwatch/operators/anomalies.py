"""Detect anomalies in chain-wide daily revenue by comparing it to its trailing mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.money import to_cents, total
from tillwatch.functions.scoring import (
    DROP,
    NORMAL,
    SPIKE,
    DEFAULT_ANOMALY_RULE,
    THRESHOLD_PCT,
    WINDOW_ROWS,
    AnomalyRule,
    Comparison,
)


def trailing_window(
    partition_cols: Sequence[str], window_rows: int = WINDOW_ROWS
) -> WindowSpec:
    """Return a window over the current and preceding rows of a series. Missing days do not count towards its size."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("sale_date")
        .rowsBetween(1 - window_rows, 0)
    )


def chain_trailing_window(
    *partition_cols: str, window_rows: int = WINDOW_ROWS
) -> WindowSpec:
    """Return a ``trailing_window`` for chain totals, breaking ties by weekday in case a faulty calendar repeats a date."""
    return trailing_window(partition_cols, window_rows).orderBy(
        "sale_date", F.asc_nulls_last("weekday")
    )


def compare_to_baseline(
    totals: DataFrame, window_spec: WindowSpec
) -> tuple[DataFrame, Comparison]:
    """Compare each ``daily_sales`` to the mean of its non-null values over ``window_spec``.

    Returns the DataFrame with window aggregates added, and a ``Comparison`` that references those columns.
    """
    windowed_df = totals.withColumn("cents", to_cents(totals.daily_sales)).withColumns(
        {
            "frame_cents": F.sum("cents").over(window_spec),
            "frame_rows": F.count("cents").over(window_spec),
        }
    )
    return windowed_df, Comparison.of_columns()


def score(
    totals: DataFrame, window_spec: WindowSpec, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Add ``rolling_7day``, ``pct_deviation`` and ``anomaly_type``. The label is based on unrounded values."""
    windowed_df, comparison = compare_to_baseline(totals, window_spec)
    return windowed_df.select(
        *totals.columns,
        comparison.rounded_baseline().alias("rolling_7day"),
        comparison.rounded_deviation().alias("pct_deviation"),
        comparison.label(threshold_pct).alias("anomaly_type"),
    )


def compute_daily_totals(clean_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate revenue by ``sale_date`` and ``weekday``.

    The inner join drops dates missing from the calendar and double-counts dates listed twice. Sales are
    pre-aggregated by date, so the join processes one row per day.
    """
    return (
        clean_sales.groupBy("date")
        .agg(F.sum("net_sales").alias("daily_sales"))
        .join(calendar.select("date", "weekday"), "date")
        .groupBy(F.col("date").alias("sale_date"), "weekday")
        .agg(F.sum("daily_sales").alias("daily_sales"))
    )


def score_chain(
    totals: DataFrame, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> DataFrame:
    """Score the chain totals from ``compute_daily_totals``. The unpartitioned window processes one row per day."""
    scored_df = score(
        totals, chain_trailing_window(window_rows=rule.window_rows), rule.threshold_pct
    )
    return scored_df.withColumn(
        "pct_deviation", scored_df.pct_deviation.try_cast("decimal(8,4)")
    )


def select_anomalous_days(scored_df: DataFrame) -> DataFrame:
    """Filter to spikes and drops, and add ``impact``: revenue minus the rounded baseline."""
    anomalies = scored_df.filter(scored_df.anomaly_type != NORMAL)
    return anomalies.withColumn(
        "impact", scored_df.daily_sales - scored_df.rolling_7day
    )


def summarize_impact_by_type(scored_df: DataFrame) -> DataFrame:
    """Return the day count and total revenue impact for each anomaly type present."""
    return (
        select_anomalous_days(scored_df)
        .groupBy("anomaly_type")
        .agg(
            F.count("*").alias("days_count"),
            F.sum("impact").alias("total_rupees_impact"),
        )
        .orderBy("anomaly_type")
    )


def compute_anomaly_kpis(scored_df: DataFrame) -> DataFrame:
    """Return the ``summarize_impact_by_type`` metrics as exactly one row, with zeros for absent anomaly types."""
    is_spike = F.col("anomaly_type") == SPIKE
    is_drop = F.col("anomaly_type") == DROP
    return select_anomalous_days(scored_df).agg(
        F.count_if(is_spike).alias("spike_days"),
        F.count_if(is_drop).alias("drop_days"),
        total(F.when(is_spike, F.col("impact"))).alias("spike_impact"),
        total(F.when(is_drop, F.col("impact"))).alias("drop_impact"),
    )


def count_by_weekday(scored_df: DataFrame) -> DataFrame:
    """Count spike and drop days per weekday, using the calendar's weekday names."""
    return (
        select_anomalous_days(scored_df)
        .groupBy("weekday", "anomaly_type")
        .agg(F.count("*").alias("days_count"))
    )
