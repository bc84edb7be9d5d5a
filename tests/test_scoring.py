import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import calendar, fact, to_decimal, sale
from tillwatch.functions.money import rounded_ratio
from tillwatch.functions.scoring import AnomalyRule
from tillwatch.operators import anomalies
from tillwatch.session import create_literal_df


def score_amounts(spark, amounts: dict[int, object], **rule):
    sales_df = fact(
        spark, [sale(offset, amount=amount) for offset, amount in amounts.items()]
    )
    return anomalies.score_chain(
        anomalies.compute_daily_totals(sales_df, calendar(spark)), AnomalyRule(**rule)
    )


def last_day(results_df) -> tuple:
    row = max(results_df.collect())
    return row.rolling_7day, row.pct_deviation, row.anomaly_type


@pytest.mark.parametrize(
    ("amounts", "baseline", "deviation", "label"),
    [
        pytest.param(
            [100] * 6 + [170],
            "110",
            "54.5455",
            "SPIKE",
            id="the day is in its own frame",
        ),
        pytest.param(
            [100] * 6 + [170, 100],
            "110",
            "-9.0909",
            "DROP",
            id="a spike lifts later baselines",
        ),
        pytest.param(
            [100] * 6 + [170, 100, 40],
            "101.43",
            "-60.5634",
            "DROP",
            id="the mean is not rounded first",
        ),
        pytest.param([93, 107], "100", "7", "NORMAL", id="the upper bound is strict"),
        pytest.param([107, 93], "100", "-7", "NORMAL", id="the lower bound is strict"),
        pytest.param(
            [930000, 1070000.01],
            "1000000.01",
            "7",
            "SPIKE",
            id="labels are judged unrounded",
        ),
        pytest.param([0, 0], "0", None, "NORMAL", id="zero baseline"),
        pytest.param(
            [0] * 6 + [70],
            "10",
            "600",
            "SPIKE",
            id="the largest deviation without refunds",
        ),
        pytest.param([-100, -300], "-200", "50", "SPIKE", id="negative baseline"),
        pytest.param([100, None], "100", None, "NORMAL", id="a day without amounts"),
        pytest.param(
            ["-9999999999.98", "9999999999.99"],
            "0.01",
            None,
            "SPIKE",
            id="deviation too large to store",
        ),
    ],
)
def test_last_day_baseline_deviation_and_label(
    spark, amounts, baseline, deviation, label
):
    expected = (to_decimal(baseline), deviation and Decimal(deviation), label)
    assert last_day(score_amounts(spark, dict(enumerate(amounts)))) == expected


def test_window_frame_counts_rows_not_days(spark):
    assert last_day(score_amounts(spark, {0: 100, 60: 300})) == (200, 50, "SPIKE")


def test_window_and_threshold_are_configurable(spark):
    amounts = {0: 5, 1: 92.5, 2: 107.5}
    assert (
        last_day(score_amounts(spark, amounts, window_rows=2, threshold_pct=7.5))[2]
        == "NORMAL"
    )
    assert (
        last_day(score_amounts(spark, amounts, window_rows=2, threshold_pct=7.49))[2]
        == "SPIKE"
    )


def test_no_anomalies_yields_empty_summary_and_zero_kpis(spark):
    results_df = score_amounts(spark, {0: 100, 1: 101})
    assert anomalies.summarize_impact_by_type(results_df).collect() == []
    assert anomalies.compute_anomaly_kpis(results_df).collect() == [(0, 0, 0, 0)]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_equals_exact_arithmetic(spark, places):
    rng = random.Random(places)

    def random_operand() -> int:
        return rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 19))

    boundary_pairs = [
        (odd * scale + delta, 2 * 10**places * scale)
        for odd, scale, delta in itertools.product((1, -3), (1, 10**14), (-1, 0, 1))
    ]
    pairs_df = create_literal_df(
        spark,
        boundary_pairs + [(random_operand(), random_operand()) for _ in range(2000)],
        "a bigint, b bigint",
    )
    ratios_df = pairs_df.withColumn(
        "ratio", rounded_ratio(F.col("a"), F.col("b"), places)
    )
    for a, b, actual in ratios_df.collect():
        magnitude = math.floor(abs(Fraction(a, b)) * 10**places + Fraction(1, 2))
        assert Fraction(actual) == Fraction(
            magnitude if a * b > 0 else -magnitude, 10**places
        ), (a, b)
