"""Classify the root cause of a store-day's sales pattern, using analyst reviews as labels.

Each cause has a distinct signal: a promotion lowers paid prices and increases units, a stock-out
produces lines with zero units, and an outage reduces all volumes equally. The features measure these
signals against each store's own baseline, so that one model works for stores of every size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import ratio
from tillwatch.models.layout import repartition_deterministically
from tillwatch.operators.calendar import filter_to_calendar
from tillwatch.operators.dimensions import join_dimension, get_list_prices
from tillwatch.operators.store_anomalies import STORE_DAY_KEY

_VOLUME_COLUMNS = ("sales", "units", "transactions", "lines")
_SHARE_COLUMNS = ("zero_share", "discounted_share", "paid_share")
FEATURES = (
    *(f"{name}_to_weekday" for name in _VOLUME_COLUMNS),
    *(f"{name}_to_recent" for name in _VOLUME_COLUMNS),
    *_SHARE_COLUMNS,
    *(f"{name}_over_usual" for name in _SHARE_COLUMNS),
)

# A binary forest's summary references the SparkSession, which Spark 4.1 cannot serialize for tasks once
# it has observed any metrics. Declaring unused classes avoids this without affecting predictions.
_MIN_CLASSES = 3


def compute_store_day_metrics(
    clean_sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate volume and share metrics for each store-day in the calendar."""
    list_value = F.when(
        clean_sales.net_sales.isNotNull(), clean_sales.units_sold * F.col("price")
    )
    sales = filter_to_calendar(clean_sales.dropna(subset="store_id"), calendar)
    return (
        join_dimension(sales, get_list_prices(products), "product_id", "left")
        .groupBy("store_id", F.col("date").alias("sale_date"))
        .agg(
            F.sum("net_sales").cast("double").alias("sales"),
            F.sum("units_sold").alias("units"),
            F.sum("transaction_count").alias("transactions"),
            F.count("*").alias("lines"),
            ratio(F.count_if(clean_sales.units_sold == 0), F.count("*")).alias(
                "zero_share"
            ),
            ratio(
                F.count_if(clean_sales.net_sales * 10 < list_value * 9),
                F.count(list_value),
            ).alias("discounted_share"),
            ratio(
                F.sum(F.when(list_value.isNotNull(), clean_sales.net_sales)),
                F.sum(list_value),
            ).alias("paid_share"),
        )
    )


def build_store_day_features(metrics: DataFrame) -> DataFrame:
    """Build ``FEATURES`` from ``compute_store_day_metrics`` output, imputing neutral values for nulls."""
    weekday_window = Window.partitionBy("store_id", F.weekday("sale_date"))
    recent_window = (
        Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-14, -1)
    )
    neutral_ratio = F.lit(1.0)
    features = {}
    for name in _VOLUME_COLUMNS:
        features[f"{name}_to_weekday"] = F.coalesce(
            F.try_divide(name, F.median(name).over(weekday_window)), neutral_ratio
        )
        features[f"{name}_to_recent"] = F.coalesce(
            F.try_divide(name, F.avg(name).over(recent_window)), neutral_ratio
        )
    for name in _SHARE_COLUMNS:
        features[f"{name}_over_usual"] = F.zeroifnull(
            metrics[name] - F.median(name).over(weekday_window)
        )
        features[name] = F.coalesce(
            name, neutral_ratio if name == "paid_share" else F.lit(0.0)
        )
    return metrics.select(
        *STORE_DAY_KEY, *(features[name].alias(name) for name in FEATURES)
    )


def join_review_labels(store_days: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join ``store_days`` to reviews with a non-null cause. Duplicate and conflicting reviews each produce a row."""
    labels = reviews.dropna(subset="cause").select(
        "review_id", "store_id", reviews.date.alias("sale_date"), "cause"
    )
    return store_days.join(labels, list(STORE_DAY_KEY))


def train(features: DataFrame, reviews: DataFrame) -> PipelineModel | None:
    """Fit a random forest to the reviewed store-days, or return ``None`` if there are none."""
    examples = join_review_labels(features, reviews)
    class_counts = dict(examples.groupBy("cause").count().collect())
    if not class_counts:
        return None
    class_names = sorted(class_counts)
    class_index = (F.array_position(F.lit(class_names), F.col("cause")) - 1).cast(
        "double"
    )
    label = class_index.alias(
        "label",
        metadata={
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(len(class_names), _MIN_CLASSES),
            }
        },
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=0),
        IndexToString(
            inputCol="prediction", outputCol="predicted_cause", labels=class_names
        ),
    ]
    training_df = repartition_deterministically(
        examples, ["review_id"], sum(class_counts.values())
    )
    return Pipeline(stages=stages).fit(training_df.select("*", label))


def classify(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Return ``predicted_cause`` and ``confidence`` for each store-day. Both are null if ``model`` is ``None``."""
    if model is None:
        null_columns = {
            "predicted_cause": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return features.select(*STORE_DAY_KEY).withColumns(null_columns)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return model.transform(features).select(
        *STORE_DAY_KEY, "predicted_cause", confidence.alias("confidence")
    )


def accuracy(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the number of reviews joined to ``predictions`` and the accuracy against them."""
    labelled_df = join_review_labels(predictions, reviews)
    is_correct = (labelled_df.predicted_cause == labelled_df.cause).cast("int")
    return labelled_df.agg(
        F.count("*").alias("reviews"), F.avg(is_correct).alias("accuracy")
    )
