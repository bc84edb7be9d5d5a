"""Queries that fit models to the sales data and return their estimates or predictions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.jobs.causes import build_cause_features, save_model, score_affected_days
from tillwatch.models import causes, effects, forecast, outliers, regression, segments
from tillwatch.operators.dedup import get_latest_measures, dedup_and_apply_per_group
from tillwatch.plans.store_monitoring import store_totals
from tillwatch.schemas import MEASURES, SERIES_KEY
from tillwatch.session import materialize
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_sales_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest each store's revenue forecast on a 14-day holdout, then save and return forecasts and actuals."""
    daily_totals = store_totals(InputTables(spark, data_dir))
    forecasts = forecast.backtest(
        daily_totals, "sale_date", forecast.fit_store_revenue, held_out_days=14
    )
    return (
        Warehouse.at(spark, warehouse_dir)
        .table("store_forecasts")
        .replace(cast_decimals_to_double(forecasts))
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest each store-product demand forecast on a 7-day holdout, then save and return forecasts and actuals."""
    inputs = InputTables(spark, data_dir)
    daily_units = forecast.select_daily_units(
        get_latest_measures(inputs.fact, "units_sold"), inputs.calendar
    )
    forecasts = forecast.backtest(
        daily_units, "date", forecast.fit_product_demand, held_out_days=7
    )
    return (
        Warehouse.at(spark, warehouse_dir).table("demand_forecasts").replace(forecasts)
    )


def store_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's revenue trend to detect growth or decline too gradual to trigger the daily anomaly rule."""
    return regression.fit_store_trends(store_totals(InputTables(spark, data_dir)))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category, using the unit price actually paid."""
    inputs = InputTables(spark, data_dir)
    response_stats = dedup_and_apply_per_group(
        inputs.fact, SERIES_KEY, MEASURES, regression.compute_price_response_stats
    )
    return regression.estimate_category_elasticities(response_stats, inputs.products)


def store_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each store-day's performance, controlling for store size and chain-wide day effects."""
    return cast_decimals_to_double(
        effects.expected_sales(store_totals(InputTables(spark, data_dir)))
    )


def store_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster stores into four segments by day-of-week sales profile, and save each segment's mean profile."""
    segmented = segments.assign_segments(
        segments.build_weekly_profiles(store_totals(InputTables(spark, data_dir)))
    )
    Warehouse.at(spark, warehouse_dir).table("segment_profiles").replace(
        segments.segment_profiles(segmented)
    )
    return segmented


def anomaly_cause_classifier(
    spark: SparkSession,
    data_dir: str,
    split: date = date(2024, 2, 15),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train on reviewed store-days before ``split`` and predict the anomaly cause of every store-day from then on.

    Save the model and its accuracy on the held-out reviews.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    features = materialize(
        build_cause_features(inputs.fact, inputs.calendar, inputs.products)
    )
    model = causes.train(features.filter(features.sale_date < split), inputs.reviews)
    save_model(warehouse, model)
    predictions = causes.classify(model, features.filter(features.sale_date >= split))
    if model:
        accuracy = warehouse.table("cause_model_accuracy").replace(
            causes.accuracy(predictions, inputs.reviews)
        )
        log.info(
            "On %d held-out reviews the cause model's accuracy is %s", *accuracy.first()
        )
    return predictions


def cause_model_scoring(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the cause model on historical sales, then load it to score store-days affected by deliveries."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    anomaly_cause_classifier(spark, data_dir, warehouse_dir=warehouse.root.path)
    all_sales = inputs.fact.unionByName(inputs.deliveries.drop("delivery_date"))
    predictions = score_affected_days(
        warehouse, all_sales, inputs.deliveries, inputs.calendar, inputs.products
    )
    existing_days = inputs.fact.select(
        "store_id", F.col("date").alias("sale_date"), F.lit(True).alias("known")
    ).distinct()
    joined = predictions.join(existing_days, ["store_id", "sale_date"], "left")
    return joined.select(
        "store_id",
        "sale_date",
        F.isnull("known").alias("is_new"),
        "predicted_cause",
        "confidence",
    )


def store_day_outlier_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save a multivariate outlier model of revenue, units and transactions, then score each store-day."""
    inputs = InputTables(spark, data_dir)
    ratios = materialize(
        dedup_and_apply_per_group(
            inputs.fact,
            ["store_id"],
            outliers.METRIC_COLUMNS,
            lambda deduped: outliers.compute_store_day_ratios(deduped, inputs.calendar),
        )
    )
    model = outliers.JointPattern.fit(ratios)
    Warehouse.at(spark, warehouse_dir).table("store_day_pattern").replace(
        model.to_table(spark)
    )
    return model.score(ratios)
