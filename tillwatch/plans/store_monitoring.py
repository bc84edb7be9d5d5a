"""Queries that detect store, region and product anomalies masked by chain-wide totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.functions.scoring import AnomalyRule
from tillwatch.jobs.export import publish_store_dashboards
from tillwatch.operators import baselines, incidents
from tillwatch.operators import store_anomalies as rules
from tillwatch.operators.dedup import get_latest_measures, dedup_and_apply_per_group
from tillwatch.schemas import SERIES_KEY
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


def store_totals(inputs: InputTables) -> DataFrame:
    """Aggregate deduplicated sales to revenue per store and calendar day, partitioned by store."""
    return dedup_and_apply_per_group(
        inputs.fact,
        rules.STORE_KEY,
        ["net_sales"],
        lambda deduped: rules.store_day_totals(deduped, inputs.calendar),
    )


def store_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store-day against the store's trailing mean."""
    return cast_decimals_to_double(
        rules.score_stores(store_totals(InputTables(spark, data_dir)))
    )


def region_category_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily revenue of each region-category pair against its trailing mean."""
    inputs = InputTables(spark, data_dir)
    deduped = get_latest_measures(inputs.fact, "net_sales")
    return cast_decimals_to_double(
        rules.score_region_categories(
            deduped, inputs.calendar, inputs.stores, inputs.products
        )
    )


def store_product_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily revenue spikes and drops in each store-product series."""
    inputs = InputTables(spark, data_dir)
    anomalies = dedup_and_apply_per_group(
        inputs.fact,
        SERIES_KEY,
        ["net_sales"],
        lambda deduped: rules.find_anomalous_product_days(deduped, inputs.calendar),
    )
    return cast_decimals_to_double(anomalies)


def zero_filled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score store-days after zero-filling missing days, so that days without sales are flagged as drops."""
    inputs = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        rules.score_stores(
            rules.fill_missing_days(store_totals(inputs), inputs.calendar)
        )
    )


def same_weekday_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score store-days against the same weekday in the previous four weeks, so weekly seasonality is not flagged."""
    return cast_decimals_to_double(
        rules.score_against_same_weekday(store_totals(InputTables(spark, data_dir)))
    )


def smoothed_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score store-days against a clipped, exponentially smoothed baseline to avoid false drops after a spike."""
    return cast_decimals_to_double(
        baselines.score_against_smoothed(store_totals(InputTables(spark, data_dir)))
    )


def clipped_store_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's baseline daily revenue by iteratively excluding outlier days."""
    return baselines.compute_clipped_baselines(
        store_totals(InputTables(spark, data_dir))
    )


def store_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store's revenue series into periods at level shifts, which a trailing mean would quickly mask."""
    return baselines.split_at_level_shifts(store_totals(InputTables(spark, data_dir)))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each store's consecutive spike days or drop days into episodes."""
    return rules.find_anomaly_episodes(store_totals(InputTables(spark, data_dir)))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group severe store revenue drops linked by time or city into incidents, so that one event raises one ticket."""
    inputs = InputTables(spark, data_dir)
    return incidents.bundle_alerts(store_totals(inputs), inputs.stores)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the anomaly rule against analyst reviews for 15 combinations of window size and threshold."""
    inputs = InputTables(spark, data_dir)
    candidate_rules = [
        AnomalyRule(window_rows, threshold)
        for window_rows in (7, 14, 28)
        for threshold in (5, 7, 10, 15, 20)
    ]
    results = rules.backtest_rules(
        store_totals(inputs), inputs.reviews, candidate_rules
    )
    return results.withColumn("threshold_pct", results.threshold_pct.cast("int"))


def store_dashboards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a JSON dashboard per store, and return each store's summary metrics and latest day."""
    dashboards = publish_store_dashboards(
        Warehouse.at(spark, warehouse_dir), store_totals(InputTables(spark, data_dir))
    )
    latest_day = F.element_at("timeline", -1)
    summary_columns = {
        "timeline_days": F.size("timeline"),
        "last_date": latest_day["date"],
        "last_sales": latest_day["sales"],
        "last_type": latest_day["type"],
    }
    return cast_decimals_to_double(
        dashboards.withColumns(summary_columns).drop("timeline")
    )
