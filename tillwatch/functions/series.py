"""Sequential time series algorithms over an array column of one store's daily totals.

Each step depends on the previous result, which window functions cannot express. The algorithms run
as Python UDFs on integer cents, where arbitrary-precision integers keep comparisons exact.
"""

import math
import sys
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIPPED_STATS_TYPE = pa.struct(
    {
        "kept_days": pa.int64(),
        "rounds": pa.int32(),
        "baseline": pa.float64(),
        "spread": pa.float64(),
    }
)
_SEGMENTS_TYPE = pa.list_(
    pa.struct(
        {"first": pa.int32(), "days_count": pa.int64(), "mean_sales": pa.float64()}
    )
)


def _apply_series_udf(
    rule: Callable[[list[int]], object], result_type: pa.DataType, cents: Column
) -> Column:
    @F.arrow_udf(from_arrow_type(result_type))
    def apply_rule(batch: pa.Array) -> pa.Array:
        return pa.array(
            [rule(series.values.to_numpy().tolist()) for series in batch], result_type
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return apply_rule.asNondeterministic()(cents)


def sigma_clipped_mean(cents: Column, sigmas: int = 3) -> Column:
    """Return the mean and standard deviation after iteratively removing outliers beyond ``sigmas``."""

    def clip(values: list[int]) -> tuple:
        iterations = 0
        while True:
            count, total = len(values), sum(values)
            scaled_variance = (
                count * sum(value * value for value in values) - total * total
            )
            threshold = sigmas * sigmas * scaled_variance
            inliers = [
                value for value in values if (count * value - total) ** 2 <= threshold
            ]
            if len(inliers) == count:
                return (
                    count,
                    iterations,
                    total / (100 * count),
                    math.sqrt(scaled_variance) / (100 * count),
                )
            values, iterations = inliers, iterations + 1

    return _apply_series_udf(clip, _CLIPPED_STATS_TYPE, cents)


def damped_baselines(cents: Column, band: float, alpha: float = 0.25) -> Column:
    """Apply exponential smoothing, first clamping each value to a relative ``band`` around the baseline."""

    def update_baseline(baseline: float, value: int) -> float:
        clamped = min(max(value / 100, (1 - band) * baseline), (1 + band) * baseline)
        return (1 - alpha) * baseline + alpha * clamped

    def smooth(values: list[int]) -> list[float]:
        return list(accumulate(values[:-1], update_baseline, initial=values[0] / 100))

    return _apply_series_udf(smooth, pa.list_(pa.float64()), cents)


def detect_level_segments(
    cents: Column, min_days: int = 14, min_shift_pct: int = 15
) -> Column:
    """Run binary segmentation, splitting to minimize squared error while the mean shift exceeds ``min_shift_pct``."""

    def find_change_point(prefix_sums: list[int], start: int, end: int) -> int | None:
        best_index, best_diff, best_weight = None, 0, 1
        for i in range(start + min_days, end - min_days + 1):
            # The means differ by diff / weight, and the split reduces error in proportion to diff^2 / weight.
            diff = abs(
                (prefix_sums[i] - prefix_sums[start]) * (end - i)
                - (prefix_sums[end] - prefix_sums[i]) * (i - start)
            )
            weight = (i - start) * (end - i)
            if diff * diff * best_weight > best_diff * best_diff * weight:
                best_index = i
                best_diff = diff
                best_weight = weight
        if best_index and 100 * best_diff > min_shift_pct * abs(
            prefix_sums[best_index] - prefix_sums[start]
        ) * (end - best_index):
            return best_index
        return None

    def split(prefix_sums: list[int], start: int, end: int) -> list[tuple]:
        change_point = find_change_point(prefix_sums, start, end)
        if change_point is None:
            return [
                (
                    start,
                    end - start,
                    (prefix_sums[end] - prefix_sums[start]) / (100 * (end - start)),
                )
            ]
        return split(prefix_sums, start, change_point) + split(
            prefix_sums, change_point, end
        )

    def segment(values: list[int]) -> list[tuple]:
        return split(list(accumulate(values, initial=0)), 0, len(values))

    return _apply_series_udf(segment, _SEGMENTS_TYPE, cents)
