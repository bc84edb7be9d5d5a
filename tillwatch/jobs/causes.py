"""Persist the cause model in the warehouse and use it to score new store-days in later runs."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillwatch.models import causes
from tillwatch.models.outliers import METRIC_COLUMNS
from tillwatch.operators.calendar import collect_distinct_dates
from tillwatch.operators.dedup import dedup_and_apply_per_group
from tillwatch.operators.store_anomalies import STORE_DAY_KEY
from tillwatch.session import materialize
from tillwatch.sources.warehouse import Warehouse, get_distinct_months

_MODELS = "cause_model"
_CURRENT = "cause_model/current.txt"


def build_cause_features(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Build model features for every store-day from the latest version of each sale."""
    metrics = dedup_and_apply_per_group(
        sales,
        ["store_id"],
        METRIC_COLUMNS,
        lambda clean: causes.compute_store_day_metrics(clean, calendar, products),
    )
    return causes.build_store_day_features(metrics)


def save_model(warehouse: Warehouse, model: PipelineModel | None) -> None:
    """Save ``model`` as the current scoring model. ``None`` records that there was no usable training data."""
    model_dir = f"{_MODELS}/{uuid.uuid4().hex}" if model else ""
    if model:
        model.save((warehouse.root / model_dir).path)
    (warehouse.root / _CURRENT).write_text(model_dir)


def load_model(warehouse: Warehouse) -> PipelineModel | None:
    if not (warehouse.root / _CURRENT).exists():
        raise FileNotFoundError(
            f"No cause model has been trained in {warehouse.root.path}"
        )
    model_dir = (warehouse.root / _CURRENT).read_text()
    return PipelineModel.load((warehouse.root / model_dir).path) if model_dir else None


def score_affected_days(
    warehouse: Warehouse,
    sales: DataFrame,
    new_sales: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Score the store-days in ``new_sales`` with the saved model and return the predictions.

    ``sales`` must be the full history, including ``new_sales``, because each day is compared with its
    store's baseline. Predictions are upserted into ``predicted_causes`` by store-day.
    """
    affected_keys = new_sales.select(
        "store_id", new_sales.date.alias("sale_date")
    ).distinct()
    features = build_cause_features(sales, calendar, products).join(
        affected_keys, list(STORE_DAY_KEY), "left_semi"
    )
    predictions = materialize(causes.classify(load_model(warehouse), features))

    table = warehouse.table("predicted_causes")
    months = get_distinct_months(collect_distinct_dates(predictions, "sale_date"))
    if table.exists():
        table.replace_months(
            predictions.unionByName(
                table.read(months).join(predictions, list(STORE_DAY_KEY), "left_anti")
            ),
            months,
        )
    else:
        table.replace(predictions)
    return predictions
