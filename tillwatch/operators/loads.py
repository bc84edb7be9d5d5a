"""Ingestion monitoring: arrival lag, hourly data quality, load status and load sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import (
    RUN_HOUR,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    truncate_to_hour,
    seconds_since_midnight,
)
from tillwatch.operators.quality import (
    EXTRACT_RULES,
    QualityGateRules,
    has_negative,
    has_null,
)
from tillwatch.operators.skew import apply_per_group, with_running_sums
from tillwatch.schemas import SALE_KEY

SESSION_GAP_MINUTES = 30


def _count_sales_by_lag(fact: DataFrame) -> DataFrame:
    """Count sales by store and ``lag``, the seconds from the end of the sale date to the sale's first load."""
    arrivals = fact.groupBy(*SALE_KEY).agg(F.min("load_timestamp").alias("arrived"))
    lag = seconds_since_midnight(arrivals.date, arrivals.arrived) - SECONDS_PER_DAY
    return arrivals.groupBy("store_id", lag.alias("lag")).agg(
        F.count("*").alias("sales")
    )


def _summarize_lags(ranked: DataFrame) -> DataFrame:
    def percentile(pct: int) -> Column:
        return F.min(
            F.when(
                (ranked.sales_before + ranked.sales) * 100 >= ranked.sales_total * pct,
                ranked.lag,
            )
        )

    is_late = ranked.lag > RUN_HOUR * SECONDS_PER_HOUR
    return ranked.groupBy("store_id").agg(
        F.sum("sales").alias("sale_count"),
        F.sum(F.when(is_late, ranked.sales).otherwise(0)).alias("late_count"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def compute_arrival_lags(fact: DataFrame) -> DataFrame:
    """Compute each store's exact first-arrival lag percentiles and count the sales that miss the next run."""

    def summarize_unskewed(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("store_id")
        sales_before = F.sum("sales").over(window.orderBy("lag")) - F.col("sales")
        ranked = _count_sales_by_lag(df).withColumns(
            {"sales_before": sales_before, "sales_total": F.sum("sales").over(window)}
        )
        return _summarize_lags(ranked)

    def summarize_skewed(df: DataFrame) -> DataFrame:
        return _summarize_lags(
            with_running_sums(
                _count_sales_by_lag(df), ["store_id"], ["lag"], sales=F.col("sales")
            )
        )

    arrivals = fact.select(*SALE_KEY, "load_timestamp").dropna(
        subset=["date", "store_id", "load_timestamp"]
    )
    return apply_per_group(arrivals, ["store_id"], summarize_unskewed, summarize_skewed)


def compute_daily_load_health(load_log: DataFrame) -> DataFrame:
    """Return the load status (OK, RECOVERED, FAILED or MISSED) for every day in the audit log's date range.

    ``shrank`` flags days on which the fact table's row count decreased.
    """
    succeeded = load_log.load_status == "SUCCESS"
    fact_load = F.when(
        succeeded & (load_log.table_name == "fact_daily_sales"),
        F.struct("load_timestamp", "row_count"),
    )
    daily_loads = load_log.groupBy(
        load_log.load_timestamp.cast("date").alias("day")
    ).agg(
        F.count_if(succeeded).alias("successes"),
        F.count_if(~succeeded).alias("failures"),
        F.max(fact_load).row_count.alias("fact_rows"),
    )
    day_window = Window.orderBy("day")
    previous_row_count = F.last("fact_rows", ignorenulls=True).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days = daily_loads.withColumns(
        {
            "earlier_rows": previous_row_count,
            "until": F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day"),
        }
    ).withColumn("run_date", F.explode(F.sequence("day", "until")))

    has_run = days.run_date == days.day
    status = (
        F.when(~has_run, "MISSED")
        .when(days.fact_rows.isNull(), "FAILED")
        .when(days.failures > 0, "RECOVERED")
    )
    return days.select(
        "run_date",
        F.when(has_run, days.successes).otherwise(0).alias("successes"),
        F.when(has_run, days.failures).otherwise(0).alias("failures"),
        F.when(has_run, days.fact_rows).alias("fact_rows"),
        status.otherwise("OK").alias("status"),
        F.coalesce(has_run & (days.fact_rows < days.earlier_rows), F.lit(False)).alias(
            "shrank"
        ),
    )


def extract_quality_flags(fact: DataFrame) -> DataFrame:
    """Select the load hour, sale key and quality flags for ``hourly_quality``, skipping null load timestamps."""
    return fact.filter(fact.load_timestamp.isNotNull()).select(
        truncate_to_hour(fact.load_timestamp).alias("window_start"),
        *SALE_KEY,
        has_null().alias("has_null"),
        has_negative().alias("has_negative"),
    )


def hourly_quality(
    quality_flags: DataFrame, rules: QualityGateRules = EXTRACT_RULES
) -> DataFrame:
    """Count null, negative and duplicate rows per load hour, and flag whether the hour would pass the quality gate."""

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", *SALE_KEY).agg(
            F.count("*").alias("copies"),
            F.count_if("has_null").alias("nulls"),
            F.count_if("has_negative").alias("negatives"),
        )

    # Keys are nearly unique, so map-side aggregation would use up task memory for no benefit.
    key_counts = apply_per_group(
        quality_flags, ["window_start", "store_id"], count_by_key
    )
    hourly = key_counts.groupBy("window_start").agg(
        F.sum("copies").alias("row_count"),
        F.sum("nulls").alias("null_rows"),
        F.sum("negatives").alias("negative_rows"),
        F.sum(key_counts.copies - 1).alias("surplus_rows"),
    )
    all_valid = (hourly.null_rows == 0) & (hourly.negative_rows == 0)
    return hourly.withColumn(
        "passed",
        all_valid & rules.few_duplicates(hourly.surplus_rows, hourly.row_count),
    )


def _combine_sessions(sessions: DataFrame, *group_cols: Column | str) -> DataFrame:
    combined = sessions.groupBy("store_id", *group_cols).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("row_count").alias("row_count"),
        F.min("oldest_sale").alias("oldest_sale"),
        F.max("newest_sale").alias("newest_sale"),
    )
    return combined.select(*sessions.columns)


def build_partial_sessions(
    fact: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each store's rows into time buckets of ``gap_minutes``.

    Rows in the same bucket always belong to the same session. A store has at most one partial
    session per bucket, regardless of its row count.
    """
    events = fact.filter(
        fact.store_id.isNotNull() & fact.load_timestamp.isNotNull()
    ).select(
        "store_id",
        fact.load_timestamp.alias("session_start"),
        fact.load_timestamp.alias("session_end"),
        F.lit(1).alias("row_count"),
        fact.date.alias("oldest_sale"),
        fact.date.alias("newest_sale"),
    )
    day = events.session_start.cast("date")
    bucket = F.floor(
        seconds_since_midnight(day, events.session_start) / (60 * gap_minutes)
    )
    return _combine_sessions(events, day.alias("day"), bucket.alias("slot"))


def merge_sessions(
    sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each store's partial or existing sessions that are at most ``gap_minutes`` apart."""
    window = Window.partitionBy("store_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    numbered = sessions.withColumn("opens", F.when(is_new_session, 1)).withColumn(
        "number", F.count("opens").over(window)
    )
    return _combine_sessions(numbered.drop("opens"), "number").drop("number")
