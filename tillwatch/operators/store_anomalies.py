"""Anomaly detection below chain level: per store, per region and category, and per store and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import to_cents, total
from tillwatch.functions.scoring import (
    DROP,
    NORMAL,
    DEFAULT_ANOMALY_RULE,
    THRESHOLD_PCT,
    AnomalyRule,
    Comparison,
)
from tillwatch.operators.anomalies import compare_to_baseline, score, trailing_window
from tillwatch.operators.calendar import filter_to_calendar, number_distinct_days
from tillwatch.operators.reports import sales_by_region_category_and_day
from tillwatch.schemas import SERIES_KEY
from tillwatch.session import create_literal_df

STORE_KEY = ("store_id",)
STORE_DAY_KEY = ("store_id", "sale_date")


def store_day_totals(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``daily_sales`` per ``store_id`` and ``sale_date``, for calendar days with non-null revenue.

    A store has at most one total per calendar day, so a window or array per store stays small even
    for a store that accounts for most of the sales.
    """
    valid_sales = filter_to_calendar(clean, calendar).filter(
        clean.store_id.isNotNull() & clean.net_sales.isNotNull()
    )
    totals = valid_sales.groupBy("store_id", "date").agg(
        F.sum("net_sales").alias("daily_sales")
    )
    return totals.withColumnRenamed("date", "sale_date")


def score_stores(
    totals: DataFrame, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> DataFrame:
    """Score each row of ``store_day_totals`` against that store's trailing mean."""
    return score(
        totals, trailing_window(STORE_KEY, rule.window_rows), rule.threshold_pct
    )


def score_region_categories(
    clean: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Score the daily revenue of each category within each region. Duplicate dimension keys cause join fan-out."""
    totals = filter_to_calendar(
        sales_by_region_category_and_day(clean, stores, products), calendar, "sale_date"
    )
    return score(totals, trailing_window(["region", "category"]))


def find_anomalous_product_days(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return spikes and drops per store and product, relative to the last seven sales in that series."""
    sales = filter_to_calendar(
        clean.dropna(subset=[*SERIES_KEY, "net_sales"]), calendar
    ).select(
        *SERIES_KEY,
        F.col("date").alias("sale_date"),
        F.col("net_sales").alias("daily_sales"),
    )
    return score(sales, trailing_window(SERIES_KEY)).filter(
        F.col("anomaly_type") != NORMAL
    )


def fill_missing_days(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Zero-fill the missing calendar days between a store's totals and flag them as ``filled``."""
    # There is one row per date, which bounds the broadcast size.
    day_index = F.broadcast(
        number_distinct_days(calendar).withColumnRenamed("date", "sale_date")
    )
    next_day_no = F.lead("day_no").over(
        Window.partitionBy("store_id").orderBy("day_no")
    )
    spans = totals.join(day_index, "sale_date").withColumn(
        "span_end", F.coalesce(next_day_no - 1, "day_no")
    )
    exploded = spans.select(
        "store_id",
        "daily_sales",
        F.posexplode(F.sequence("day_no", "span_end")).alias("step", "day_no"),
    )
    is_gap = exploded.step > 0
    return exploded.join(day_index, "day_no").select(
        *STORE_DAY_KEY,
        is_gap.alias("filled"),
        F.when(is_gap, 0).otherwise(exploded.daily_sales).alias("daily_sales"),
    )


def score_against_same_weekday(
    totals: DataFrame, weeks: int = 4, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Score each store-day against the same weekday of the previous ``weeks``, excluding the current day."""
    epoch_day = F.unix_date("sale_date")
    window = (
        Window.partitionBy("store_id", F.weekday("sale_date"))
        .orderBy(epoch_day)
        .rangeBetween(-7 * weeks, -7)
    )
    windowed, comparison = compare_to_baseline(totals, window)
    return windowed.select(
        *totals.columns,
        comparison.frame_rows.cast("int").alias("weeks_used"),
        comparison.baseline().alias("baseline"),
        comparison.rounded_deviation().alias("pct_deviation"),
        comparison.label(threshold_pct).alias("anomaly_type"),
    )


def find_anomaly_episodes(totals: DataFrame) -> DataFrame:
    """Group a store's consecutive days with the same anomaly type into episodes and sum their impact."""
    windowed, comparison = compare_to_baseline(totals, trailing_window(STORE_KEY))
    anomalies = windowed.withColumn("anomaly_type", comparison.label()).filter(
        F.col("anomaly_type") != NORMAL
    )
    row_number = F.row_number().over(
        Window.partitionBy("store_id", "anomaly_type").orderBy("sale_date")
    )
    return (
        anomalies.withColumn("run", F.date_sub("sale_date", row_number))
        .groupBy("store_id", "anomaly_type", "run")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.count("*").alias("days_count"),
            F.sum(comparison.excess()).alias("impact"),
        )
        .select(
            "store_id", "start_date", "end_date", "anomaly_type", "days_count", "impact"
        )
    )


def find_shortfalls(
    totals: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return the store-days labelled as drops, with their unrounded ``baseline`` and the ``shortfall`` from it."""
    windowed, comparison = compare_to_baseline(totals, trailing_window(STORE_KEY))
    return windowed.filter(comparison.label(threshold_pct) == DROP).select(
        *totals.columns,
        comparison.baseline().alias("baseline"),
        (-comparison.excess()).alias("shortfall"),
    )


def _with_anomaly_directions(
    totals: DataFrame, rules: Sequence[AnomalyRule]
) -> DataFrame:
    """Return each store-day with a ``directions`` array, one entry per rule: 1 for a spike, -1 for a drop, else 0."""
    windows = {
        rule.window_rows: trailing_window(STORE_KEY, rule.window_rows) for rule in rules
    }
    windowed = totals.withColumn("cents", to_cents(totals.daily_sales)).select(
        "*",
        *(
            F.sum("cents").over(window).alias(f"cents_{size}")
            for size, window in windows.items()
        ),
        *(
            F.count("cents").over(window).alias(f"rows_{size}")
            for size, window in windows.items()
        ),
    )
    comparisons = {
        size: Comparison(
            windowed.cents, windowed[f"cents_{size}"], windowed[f"rows_{size}"]
        )
        for size in windows
    }
    directions = [
        comparisons[rule.window_rows].direction(rule.threshold_pct) for rule in rules
    ]
    return windowed.select(*STORE_DAY_KEY, F.array(*directions).alias("directions"))


def backtest_rules(
    totals: DataFrame, reviews: DataFrame, rules: Sequence[AnomalyRule]
) -> DataFrame:
    """Count the store-days that each rule flags and evaluate the rule against analyst reviews.

    A reviewed store-day is an incident if any of its causes is not NONE.
    """
    incident_labels = reviews.groupBy("store_id", reviews.date.alias("sale_date")).agg(
        F.bool_or(reviews.cause != "NONE").alias("incident")
    )
    # There are few distinct outcome combinations, so aggregate before exploding to one row per rule.
    outcome_counts = (
        _with_anomaly_directions(totals, rules)
        .join(incident_labels, list(STORE_DAY_KEY), "left")
        .groupBy("incident", "directions")
        .agg(F.count("*").alias("days"))
        .select(
            F.posexplode("directions").alias("rule_no", "direction"), "incident", "days"
        )
    )
    numbered_rules = create_literal_df(
        totals.sparkSession,
        [
            (rule_no, rule.window_rows, rule.threshold_pct)
            for rule_no, rule in enumerate(rules)
        ],
        "rule_no int, window_rows int, threshold_pct double",
    )
    direction = F.col("direction")
    is_incident = F.col("incident")
    conditions = {
        "spike_days": direction > 0,
        "drop_days": direction < 0,
        "caught": is_incident & (direction != 0),
        "missed": is_incident & (direction == 0),
        "false_alarms": ~is_incident & (direction != 0),
    }
    metrics = [
        total(F.when(condition, F.col("days"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        numbered_rules.join(outcome_counts, "rule_no", "left")
        .groupBy("window_rows", "threshold_pct")
        .agg(*metrics)
    )
