"""Multivariate outlier detection on store-day revenue, units and transactions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import ratio
from tillwatch.operators.calendar import filter_to_calendar
from tillwatch.session import create_literal_df

METRIC_COLUMNS = ("net_sales", "units_sold", "transaction_count")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

# Eigenvalues below this fraction of the largest eigenvalue are treated as rounding noise.
_SINGULARITY_TOLERANCE = 1e-13


def compute_store_day_ratios(clean_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum the three metrics per store-day, keep rows where all are positive, and divide by the store's means."""
    totals = (
        filter_to_calendar(clean_sales.dropna(subset="store_id"), calendar)
        .groupBy("store_id", F.col("date").alias("sale_date"))
        .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
        .dropna(subset=list(METRIC_COLUMNS))
        .filter(F.least(*METRIC_COLUMNS) > 0)
    )
    store_window = Window.partitionBy("store_id")
    day_count = F.count("*").over(store_window)
    return totals.withColumns(
        {
            name: ratio(totals[name] * day_count, F.sum(name).over(store_window))
            for name in METRIC_COLUMNS
        }
    )


@dataclass(frozen=True)
class JointPattern:
    """Mean vector and population covariance of ``compute_store_day_ratios`` output, in ``METRIC_COLUMNS`` order."""

    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, ratios: DataFrame) -> "JointPattern":
        means, covariance = ratios.agg(
            F.array(*map(F.avg, METRIC_COLUMNS)),
            F.array(
                *(
                    F.array(*(F.covar_pop(x_col, y_col) for y_col in METRIC_COLUMNS))
                    for x_col in METRIC_COLUMNS
                )
            ),
        ).first()
        return cls(np.array(means, dtype=float), np.array(covariance, dtype=float))

    @classmethod
    def from_table(cls, table: DataFrame) -> "JointPattern":
        rows = sorted(table.collect(), key=lambda row: METRIC_COLUMNS.index(row.figure))
        return cls(
            np.array([row.mean for row in rows]),
            np.array([row.covariances for row in rows]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(METRIC_COLUMNS, self.means.tolist(), self.covariance.tolist())
        return create_literal_df(
            spark, rows, "figure string, mean double, covariances array<double>"
        )

    def score(
        self, ratios: DataFrame, threshold: float = OUTLIER_THRESHOLD
    ) -> DataFrame:
        """Score each store-day by squared Mahalanobis distance. The score is null if the covariance is singular."""
        scored_df = ratios.select(
            "store_id", "sale_date", self._squared_distance().alias("score")
        )
        return scored_df.withColumn(
            "is_outlier", F.coalesce(scored_df.score > threshold, F.lit(False))
        )

    def _squared_distance(self) -> Column:
        eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(self.covariance))
        if eigenvalues[0] <= _SINGULARITY_TOLERANCE * eigenvalues[-1]:
            return F.lit(None).cast("double")
        centred = [
            F.col(name) - mean
            for name, mean in zip(METRIC_COLUMNS, self.means.tolist())
        ]
        whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
        return sum(
            sum(weight * value for weight, value in zip(axis, centred)) ** 2
            for axis in whitening_matrix
        )
