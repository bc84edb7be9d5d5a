"""Validate models against holdout data, synthetic ground truth and NumPy reference solutions."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import day, totals
from tests.comparison import assert_same_rows, run_sql
from tillwatch.models import causes, effects, forecast, outliers, regression, segments
from tillwatch.operators.dedup import get_latest_versions
from tillwatch.plans import modelling
from tillwatch.plans.shared_sql import CLEAN_IN_CALENDAR, STORE_TOTALS
from tillwatch.plans.store_monitoring import store_totals
from tillwatch.session import materialize
from tillwatch.sources.inputs import InputTables


def compute_forecast_errors(
    forecasts: dict, rows: list[tuple], held_out_days: int, naive_days: int | None
) -> tuple[float, float]:
    """Return the total absolute holdout errors of the forecasts and a naive baseline.

    The baseline is the mean of each series' last ``naive_days`` training values, or all of them if None.
    """
    cutoff = max(sale_date for _, sale_date, _ in rows) - timedelta(days=held_out_days)
    training = defaultdict(list)
    for series, sale_date, value in sorted(rows):
        if sale_date <= cutoff:
            training[series].append(value)
    held_out = {
        (series, sale_date): value
        for series, sale_date, value in rows
        if sale_date > cutoff and len(training[series]) >= 28
    }
    assert {key: actual for key, (actual, _) in forecasts.items()} == held_out
    assert all(0 <= predicted < np.inf for _, predicted in forecasts.values())
    naive_error = sum(
        abs(value - np.mean(training[series][-(naive_days or 0) :]))
        for (series, _), value in held_out.items()
    )
    return (
        sum(abs(actual - predicted) for actual, predicted in forecasts.values()),
        naive_error,
    )


def test_store_forecasts_outperform_recent_mean(spark, medium_dir):
    forecasts = {
        row[:2]: row[2:]
        for row in modelling.store_sales_forecast(spark, medium_dir).collect()
    }
    rows = run_sql(
        medium_dir,
        f"SELECT store_id, sale_date, daily_sales::DOUBLE FROM {STORE_TOTALS}",
    )[1]
    error, naive_error = compute_forecast_errors(
        forecasts, rows, held_out_days=14, naive_days=28
    )
    assert error < naive_error


def test_demand_forecasts_outperform_training_mean(spark, medium_dir):
    forecasts = {
        (row[1:3], row.date): row[3:]
        for row in modelling.product_demand_forecast(spark, medium_dir).collect()
    }
    sql = f"""SELECT store_id, product_id, date, units_sold FROM {CLEAN_IN_CALENDAR}
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND units_sold >= 0"""
    rows = [(row[:2], *row[2:]) for row in run_sql(medium_dir, sql)[1]]
    error, naive_error = compute_forecast_errors(
        forecasts, rows, held_out_days=7, naive_days=None
    )
    assert error < naive_error


def test_demand_forecasts_are_the_same_without_adaptive_execution(
    spark, messy_dir, set_conf
):
    aqe_rows = modelling.product_demand_forecast(spark, messy_dir).collect()
    set_conf("spark.sql.adaptive.enabled", "false")
    assert (
        sorted(modelling.product_demand_forecast(spark, messy_dir).collect())
        == sorted(aqe_rows)
        != []
    )


def test_demand_forecasts_deduplicate_fact_table_once(spark, messy_dir):
    inputs = InputTables(spark, messy_dir)
    row_counter = spark.sparkContext.accumulator(0)
    units_df = forecast.select_daily_units(
        get_latest_versions(inputs.fact), inputs.calendar
    )
    instrumented_df = units_df.mapInArrow(
        lambda batches: (row_counter.add(len(batch)) or batch for batch in batches),
        units_df.schema,
    )
    assert (
        forecast.backtest(
            instrumented_df, "date", forecast.fit_product_demand, 7
        ).count()
        > 0
    )
    assert row_counter.value == units_df.count()


def test_forecast_captures_stable_weekly_seasonality(spark):
    weekly_pattern = [100, 100, 100, 100, 150, 250, 0]
    sales_df = totals(
        spark,
        {
            1: {offset: weekly_pattern[offset % 7] for offset in range(84)},
            2: dict.fromkeys(range(84), 0),
        },
    )
    for row in forecast.backtest(
        sales_df, "sale_date", forecast.fit_store_revenue, 14
    ).collect():
        assert row.forecast == pytest.approx(float(row.daily_sales), rel=0.02)


def test_trends_match_full_least_squares_fit(spark):
    rng = random.Random(2)
    daily_sales = {
        offset: 500 + 3 * offset + 80 * (offset % 7 == 5) + rng.randrange(40)
        for offset in rng.sample(range(90), 60)
    }
    design = np.array(
        [
            [offset, *(offset % 7 == weekday for weekday in range(7))]
            for offset in daily_sales
        ],
        dtype=float,
    )
    solution, (squared_error,), *_ = np.linalg.lstsq(design, list(daily_sales.values()))
    expected_fit = map(
        float,
        (
            solution[0],
            np.sqrt(squared_error / 60),
            1 - squared_error / 60 / np.var([*daily_sales.values()]),
        ),
    )
    sales_df = totals(
        spark,
        {
            1: daily_sales,
            2: dict.fromkeys(range(28), 0.1),
            3: dict.fromkeys(range(27), 5),
        },
    )
    assert_same_rows(
        regression.fit_store_trends(sales_df).collect(),
        [(1, 60, *expected_fit), (2, 28, 0.0, 0.0, None)],
    )


def test_expected_sales_match_marginal_totals_and_are_multiplicative(spark, messy_dir):
    rows = modelling.store_day_effects(spark, messy_dir).collect()
    sql = f"SELECT store_id, sale_date, daily_sales::DOUBLE FROM {STORE_TOTALS} WHERE daily_sales > 0"
    assert_same_rows([row[:3] for row in rows], run_sql(messy_dir, sql)[1])
    factor_levels = list(
        {row.store_id for row in rows} | {row.sale_date for row in rows}
    )
    design = np.array(
        [[level in row[:2] for level in factor_levels] for row in rows], dtype=float
    )
    actual, expected, performance = np.array([row[2:] for row in rows]).T
    assert design.T @ expected == pytest.approx(design.T @ actual, rel=1e-9)
    assert design @ np.linalg.lstsq(design, np.log(expected))[0] == pytest.approx(
        np.log(expected), abs=1e-9
    )
    assert performance == pytest.approx(actual / expected)


def test_day_effects_converge_with_minimal_store_overlap(spark):
    # Each store shares one day with the next, so the exact fit reproduces every total.
    rng = random.Random(4)
    sales_by_store = {
        store: {store: rng.randrange(50, 500), store + 1: rng.randrange(50, 500)}
        for store in range(60)
    }
    rows = effects.expected_sales(
        totals(spark, sales_by_store | {99: {80: 1, 81: 1000}}), max_passes=30
    ).collect()
    assert [row.performance for row in rows] == pytest.approx([1] * 122, rel=1e-8)


def test_segments_are_compact_and_deterministic(spark, medium_dir):
    rows = sorted(modelling.store_segments(spark, medium_dir).collect())
    sql = f"""SELECT store_id, list(mean ORDER BY weekday) FROM (
        SELECT store_id, isodow(sale_date) AS weekday, avg(daily_sales) AS mean FROM {STORE_TOTALS}
        WHERE daily_sales > 0 GROUP BY ALL) GROUP BY 1 HAVING count(*) = 7"""
    expected = [
        (store, *(7 * mean / sum(means) for mean in means))
        for store, means in run_sql(medium_dir, sql)[1]
    ]
    assert_same_rows([row[:8] for row in rows], expected)

    profiles = np.array([row[1:8] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(
            ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    repartitioned_df = segments.build_weekly_profiles(
        store_totals(InputTables(spark, medium_dir))
    ).repartition(5)
    assert sorted(segments.assign_segments(repartitioned_df).collect()) == rows


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_segment_count_is_limited_by_distinct_profiles(spark, distinct):
    saturday_sales = [100] * 50 + [100.01, 100.02, 900][: distinct - 1]
    sales = {
        store: dict(enumerate([100] * 5 + [amount, 100]))
        for store, amount in enumerate(saturday_sales)
    }
    rows = segments.assign_segments(
        segments.build_weekly_profiles(totals(spark, sales))
    ).collect()
    assert {row.segment for row in rows} == set(range(distinct))


def test_outlier_scores_equal_squared_mahalanobis_distance(spark, messy_dir):
    sql = f"""SELECT store_id, date, a / avg(a) OVER store, b / avg(b) OVER store, c / avg(c) OVER store FROM (
        SELECT store_id, date, sum(net_sales)::DOUBLE AS a, sum(units_sold) AS b, sum(transaction_count) AS c
        FROM {CLEAN_IN_CALENDAR} WHERE store_id IS NOT NULL GROUP BY ALL HAVING a > 0 AND b > 0 AND c > 0
    ) WINDOW store AS (PARTITION BY store_id)"""
    rows = run_sql(messy_dir, sql)[1]
    ratios = np.array([row[2:] for row in rows])
    centred = ratios - ratios.mean(axis=0)
    scores = (
        (centred @ np.linalg.inv(np.cov(ratios.T, bias=True)) * centred)
        .sum(axis=1)
        .tolist()
    )
    expected = [(*row[:2], score, score > 16.27) for row, score in zip(rows, scores)]
    assert_same_rows(
        modelling.store_day_outlier_model(spark, messy_dir).collect(), expected
    )


def test_saved_model_with_singular_covariance_returns_null_scores(spark, warehouse):
    totals_df = totals(spark, {1: {0: 1, 1: 2, 2: 4, 3: 9}})
    amount = totals_df.daily_sales.cast("double")
    ratios_df = totals_df.withColumns(
        {
            "net_sales": amount / 3,
            "units_sold": amount / 7,
            "transaction_count": amount**2,
        }
    )
    saved_model = warehouse.table("pattern").replace(
        outliers.JointPattern.fit(ratios_df).to_table(spark)
    )
    assert {
        row[2:]
        for row in outliers.JointPattern.from_table(saved_model)
        .score(ratios_df)
        .collect()
    } == {(None, False)}


def test_predicted_causes_match_held_out_reviews(spark, medium_dir):
    rows = modelling.anomaly_cause_classifier(spark, medium_dir).collect()
    sql = f"SELECT DISTINCT store_id, date FROM {CLEAN_IN_CALENDAR} WHERE store_id IS NOT NULL AND date >= '2024-02-15'"
    assert_same_rows([row[:2] for row in rows], run_sql(medium_dir, sql)[1])
    assert all(0 <= row.confidence <= 1 for row in rows)

    predicted = {row[:2]: row.predicted_cause for row in rows}
    reviews = run_sql(
        medium_dir,
        "SELECT store_id, date, cause FROM store_day_reviews WHERE cause IS NOT NULL",
    )[1]
    assert (
        np.mean(
            [predicted[row[:2]] == row[2] for row in reviews if row[:2] in predicted]
        )
        >= 0.75
    )


@pytest.fixture
def messy_features(spark, messy_dir):
    inputs = InputTables(spark, messy_dir)
    metrics_df = causes.compute_store_day_metrics(
        get_latest_versions(inputs.fact), inputs.calendar, inputs.products
    )
    return materialize(causes.build_store_day_features(metrics_df))


def test_saved_cause_model_ignores_later_reviews_and_row_order(
    spark, messy_dir, messy_features, tmp_path
):
    reviews_df = InputTables(spark, messy_dir).reviews
    split_date = date(2024, 2, 15)
    train_df = messy_features.filter(F.col("sale_date") < split_date)
    causes.train(train_df, reviews_df).save(str(tmp_path / "model"))
    saved = PipelineModel.load(str(tmp_path / "model"))
    retrained = causes.train(
        train_df.repartition(5),
        reviews_df.filter(reviews_df.date < split_date).repartition(3),
    )
    saved_rows, retrained_rows = (
        sorted(causes.classify(model, messy_features).collect())
        for model in (saved, retrained)
    )
    assert saved_rows == retrained_rows


def test_cause_classifier_handles_single_class_or_no_labels(
    spark, messy_dir, messy_features
):
    # Load jobs count rows with an Observation, so the model must work in a session that has used one.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    reviews_df = InputTables(spark, messy_dir).reviews
    for cause, expected in (("OUTAGE", ("OUTAGE", 1.0)), ("never given", (None, None))):
        model = causes.train(
            messy_features, reviews_df.filter(reviews_df.cause == cause)
        )
        prediction_counts = Counter(
            row[2:] for row in causes.classify(model, messy_features).collect()
        )
        assert prediction_counts == {expected: messy_features.count()}
