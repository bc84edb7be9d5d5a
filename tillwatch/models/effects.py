"""Model revenue as a store factor times a day factor, fitted on observed store-days.

Store factors can be derived from day factors, so only the day factors, one per calendar day, are
kept between passes. Each pass aggregates ``schedules``: the distinct sets of ``days`` on which stores
traded, each with the total ``revenue`` of its stores.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.session import create_literal_df, materialize

# One aggregation pass over the schedules, as a function of the day factors.
AggregationPass = Callable[[np.ndarray], np.ndarray]


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def _compute_expected_daily_revenue(
    schedules: DataFrame, day_factors: np.ndarray
) -> np.ndarray:
    """Allocate each store's revenue to its trading days in proportion to ``day_factors``, and sum by day."""
    factors = _array_literal(day_factors)
    store_factor = schedules.revenue / F.aggregate(
        "days", F.lit(0.0), lambda acc, day: acc + factors[day]
    )
    trading_days = schedules.withColumn("factor", store_factor).select(
        F.explode("days").alias("day_no"), "factor"
    )
    return day_factors * [
        factor
        for _, factor in sorted(trading_days.groupBy("day_no").sum("factor").collect())
    ]


def _compute_day_coupling_matrix(
    schedules: DataFrame, day_factors: np.ndarray
) -> np.ndarray:
    """Compute the rate at which expected revenue shifts to each day from each other day as its log factor rises."""
    num_days = len(day_factors)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coupling = np.zeros((num_days, num_days))
        for batch in batches:
            shares = np.zeros((len(batch), num_days))
            for row, days in zip(shares, batch["days"]):
                row[days] = day_factors[days] / day_factors[days].sum()
            coupling += (shares.T * batch["revenue"].to_numpy()) @ shares
        yield pd.DataFrame(
            {"cell": np.arange(num_days * num_days), "revenue": coupling.ravel()}
        )

    cells = (
        schedules.mapInPandas(aggregate_partition, "cell bigint, revenue double")
        .groupBy("cell")
        .sum("revenue")
    )
    return (
        cells.toArrow().sort_by("cell").column(1).to_numpy().reshape(num_days, num_days)
    )


def _fit_day_factors(
    actual: np.ndarray,
    compute_expected: AggregationPass,
    compute_coupling: AggregationPass,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Solve for the factors that make each day's expected revenue equal its ``actual`` revenue.

    Iterative proportional fitting is cheap and converges in a few passes when most stores trade on most days.
    It stalls when trading periods barely overlap, in which case the solver switches to damped Newton steps.
    """
    factors = np.ones_like(actual)
    previous_error = np.inf
    stalled = False
    for _ in range(max_passes):
        fitted = compute_expected(factors)
        relative_residuals = actual / fitted - 1
        error = np.abs(relative_residuals).max(initial=0)
        if error < tolerance:
            return factors
        stalled = stalled or error > previous_error / 2
        previous_error = error
        if stalled:
            step = np.linalg.lstsq(
                np.eye(len(actual)) - compute_coupling(factors) / fitted[:, None],
                relative_residuals,
                rcond=1e-13,
            )[0]
            factors = factors * np.exp(step * np.log1p(np.ptp(step)) / np.ptp(step))
        else:
            factors = factors * (1 + relative_residuals)
    raise RuntimeError(f"The day factors did not settle within {max_passes} passes.")


def expected_sales(
    totals: DataFrame, tolerance: float = 1e-11, max_passes: int = 200
) -> DataFrame:
    """Add ``expected_sales`` and ``performance`` (actual / expected) to the positive store-day totals.

    Expected sales sum to actual sales for every store and for every date.
    """
    positive_totals = materialize(totals.where(totals.daily_sales > 0))
    revenue_by_date = dict(
        sorted(
            positive_totals.groupBy("sale_date")
            .agg(F.sum("daily_sales").cast("double"))
            .collect()
        )
    )
    # Safe to broadcast: the lookup has only one row per calendar day.
    day_lookup = F.broadcast(
        create_literal_df(
            totals.sparkSession,
            enumerate(revenue_by_date),
            "day_no int, sale_date date",
        )
    )
    store_days = positive_totals.join(day_lookup, "sale_date")
    schedules = materialize(
        store_days.groupBy("store_id")
        .agg(
            F.sort_array(F.collect_list("day_no")).alias("days"),
            F.sum("daily_sales").alias("revenue"),
        )
        .groupBy("days")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    aggregation_passes = partial(_compute_expected_daily_revenue, schedules), partial(
        _compute_day_coupling_matrix, schedules
    )
    factors = _fit_day_factors(
        np.array(list(revenue_by_date.values())),
        *aggregation_passes,
        tolerance,
        max_passes,
    )

    store_window = Window.partitionBy("store_id")
    day_factor = F.col("day_factor")
    return (
        store_days.withColumn("day_factor", _array_literal(factors)[store_days.day_no])
        .withColumn(
            "expected_sales",
            day_factor
            * F.sum("daily_sales").over(store_window)
            / F.sum(day_factor).over(store_window),
        )
        .select(
            *totals.columns,
            "expected_sales",
            (store_days.daily_sales / F.col("expected_sales")).alias("performance"),
        )
    )
