"""Test the per-store baseline operators against naive reference implementations that use exact fractions."""

import random
from fractions import Fraction
from statistics import mean, pstdev, pvariance

from tests.builders import day, totals
from tests.comparison import assert_same_rows
from tillwatch.operators.baselines import (
    compute_clipped_baselines,
    split_at_level_shifts,
)


def stores() -> dict[int, dict[int, int]]:
    rng = random.Random(3)
    series = [
        [7],
        [5] * 40,
        [0] * 9 + [10],
        [0] * 10 + [10],
        [1] * 30 + [10, 100, 1000, 10**12],
        [100] * 14 + [115] * 14,
        [100] * 14 + [116] * 14,
        [100] * 15 + [300] * 5 + [100] * 15,
        [-100] * 20 + [-50] * 20 + [0] * 20 + [1] * 20,
    ]
    for _ in range(12):
        levels = [
            level
            for level in rng.choices([80, 100, 130], k=4)
            for _ in range(rng.randrange(5, 30))
        ]
        series.append(
            [
                level + rng.randrange(20) + 500 * (rng.random() < 0.03)
                for level in levels
            ]
        )
    return {
        store_id: {2 * i: amount for i, amount in enumerate(amounts)}
        for store_id, amounts in enumerate(series)
    }


def test_clipped_baselines_match_reference(spark):
    def sigma_clip(store_id: int, daily_totals: dict[int, int]) -> tuple:
        inliers, iterations = [Fraction(amount) for amount in daily_totals.values()], 0
        while outliers := {
            value
            for value in inliers
            if (value - mean(inliers)) ** 2 > 9 * pvariance(inliers)
        }:
            inliers, iterations = [
                value for value in inliers if value not in outliers
            ], iterations + 1
        return (
            store_id,
            len(daily_totals),
            len(inliers),
            iterations,
            float(mean(inliers)),
            float(pstdev(inliers)),
        )

    expected = [sigma_clip(*store) for store in stores().items()]
    assert max(row[3] for row in expected) >= 3
    assert_same_rows(
        compute_clipped_baselines(totals(spark, stores())).collect(), expected
    )


def test_level_shift_periods_match_reference(spark):
    def split_periods(
        store_id: int, dates: list[int], amounts: list[Fraction]
    ) -> list[tuple]:
        def squared_error(split: int) -> Fraction:
            return sum(
                len(segment) * pvariance(segment)
                for segment in (amounts[:split], amounts[split:])
            )

        split = min(range(14, len(amounts) - 13), key=squared_error, default=None)
        if split and abs(mean(amounts[split:]) - mean(amounts[:split])) > Fraction(
            15, 100
        ) * abs(mean(amounts[:split])):
            return split_periods(
                store_id, dates[:split], amounts[:split]
            ) + split_periods(store_id, dates[split:], amounts[split:])
        return [
            (store_id, day(dates[0]), day(dates[-1]), len(dates), float(mean(amounts)))
        ]

    expected = [
        period
        for store_id, daily_totals in stores().items()
        for period in split_periods(
            store_id,
            list(daily_totals),
            [Fraction(amount) for amount in daily_totals.values()],
        )
    ]
    assert_same_rows(split_at_level_shifts(totals(spark, stores())).collect(), expected)
