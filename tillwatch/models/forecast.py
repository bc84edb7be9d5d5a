"""Short-term forecasts from a recent level and multiplicative weekday seasonality.

Promotions, outages and bulk orders are unpredictable, so both models clip outliers before
averaging. Each series is fitted with windows and aggregates over its own history only.

A fitted model is a table with one row per series: its key, a ``level`` and seven seasonal factors
in ``rhythms``, starting with Monday.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.calendar import filter_to_calendar
from tillwatch.operators.skew import Transform, join_lookup
from tillwatch.schemas import SALE_KEY, SERIES_KEY
from tillwatch.session import materialize

MIN_TRAINING_DAYS = 28
HALF_LIFE_DAYS = 14

_QUANTIZATION_SCALE = 2.0**20


def _recency_weight(date_col: str, latest_date: Column) -> Column:
    return F.pow(0.5, F.datediff(latest_date, date_col) / HALF_LIFE_DAYS)


def _deterministic_sum(value: Column) -> Column:
    """Sum independently of row order by quantizing doubles to a coarse binary grid, where addition is exact."""
    return F.sum(F.rint(value * _QUANTIZATION_SCALE)) / _QUANTIZATION_SCALE


def _weekday_seasonality() -> Column:
    """Aggregate seasonal factors (``rhythm``) into an array indexed by ``weekday_no``, defaulting to 1."""
    weekday_factors = [
        F.max(F.when(F.col("weekday_no") == weekday_index, F.col("rhythm")))
        for weekday_index in range(7)
    ]
    return F.array(
        *(F.coalesce(factor, F.lit(1.0)) for factor in weekday_factors)
    ).alias("rhythms")


def fit_store_revenue(totals: DataFrame, band: float = 0.2) -> DataFrame:
    """Fit a daily revenue model for each store with enough history.

    A weekday's seasonal factor is the median ratio of its sales to the centred 14-day moving average. The level
    is a recency-weighted mean of the deseasonalized totals, each clipped to within ``band`` of their recent median.
    """
    store_window = Window.partitionBy("store_id")
    sales = totals.daily_sales.cast("double")
    moving_avg = F.avg(sales).over(store_window.orderBy("sale_date").rowsBetween(-7, 6))
    seasonal_factor = F.median("to_fortnight").over(
        Window.partitionBy("store_id", "weekday_no")
    )
    is_recent = F.col("days_after") < MIN_TRAINING_DAYS
    daily_df = (
        totals.withColumns(
            {
                "weekday_no": F.weekday("sale_date"),
                "to_fortnight": F.when(moving_avg > 0, sales / moving_avg).otherwise(1),
                "days_after": F.count("*").over(store_window)
                - F.row_number().over(store_window.orderBy("sale_date")),
            }
        )
        .withColumn("rhythm", F.greatest(seasonal_factor, F.lit(0)))
        .withColumn("net", F.try_divide(sales, "rhythm"))
        .withColumns(
            {
                "usual": F.median(F.when(is_recent, F.col("net"))).over(store_window),
                "weight": F.when(
                    F.col("rhythm") > 0,
                    _recency_weight("sale_date", F.max("sale_date").over(store_window)),
                ),
            }
        )
    )
    clipped_sales = F.least(
        F.greatest(daily_df.net, daily_df.usual * (1 - band)),
        daily_df.usual * (1 + band),
    )
    level = F.try_divide(
        _deterministic_sum(daily_df.weight * clipped_sales),
        _deterministic_sum(daily_df.weight),
    )
    store_models = daily_df.groupBy("store_id").agg(
        F.count("*").alias("days"), level.alias("level"), _weekday_seasonality()
    )
    return store_models.filter(store_models.days >= MIN_TRAINING_DAYS).drop("days")


def select_daily_units(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Select demand training rows: dates in the calendar, non-null store and product ids, and no refunds."""
    units = sales.select(*SALE_KEY, "units_sold").dropna().filter(sales.units_sold >= 0)
    return filter_to_calendar(units, calendar)


def _aggregate_units_by_weekday(units: DataFrame, max_factor: float) -> DataFrame:
    """Compute unweighted and recency-weighted sums per series and weekday, for series with enough history."""
    series_window = Window.partitionBy(*SERIES_KEY)
    daily_df = units.withColumns(
        {
            "usual": F.median("units_sold").over(series_window),
            "weight": _recency_weight("date", F.max("date").over(series_window)),
        }
    )
    clipped_units = F.least(
        F.greatest(daily_df.units_sold, daily_df.usual / max_factor),
        daily_df.usual * max_factor + 1,
    )
    return (
        daily_df.groupBy(*SERIES_KEY, F.weekday("date").alias("weekday_no"))
        .agg(
            F.count("*").alias("days"),
            _deterministic_sum(clipped_units).alias("units"),
            _deterministic_sum(daily_df.weight * clipped_units).alias("recent_units"),
            _deterministic_sum(daily_df.weight).alias("recent_days"),
        )
        .withColumns(
            {
                "series_days": F.sum("days").over(series_window),
                "series_units": F.sum("units").over(series_window),
            }
        )
        .filter(F.col("series_days") >= MIN_TRAINING_DAYS)
    )


def fit_product_demand(units: DataFrame, max_factor: float = 2) -> DataFrame:
    """Fit a daily unit demand model for each store and product with enough history.

    Units are clipped to within a factor of ``max_factor`` of the series median. A single product's sales
    are too sparse to estimate seasonality, so store-level seasonal factors are used instead.
    """
    weekday_stats = materialize(_aggregate_units_by_weekday(units, max_factor))
    baseline_units = (
        weekday_stats.days * weekday_stats.series_units / weekday_stats.series_days
    )
    seasonal_factor = F.try_divide(
        _deterministic_sum(weekday_stats.units), _deterministic_sum(baseline_units)
    )
    store_weekday_factors = weekday_stats.groupBy("store_id", "weekday_no").agg(
        seasonal_factor.alias("rhythm")
    )
    store_seasonality = materialize(
        store_weekday_factors.groupBy("store_id").agg(_weekday_seasonality())
    )

    exposure = F.col("recent_days") * F.col("rhythms")[F.col("weekday_no")]
    level = F.try_divide(
        _deterministic_sum(F.col("recent_units")), _deterministic_sum(exposure)
    )
    joined_df = join_lookup(
        weekday_stats, store_seasonality, ["store_id"], spread_by=["product_id"]
    )
    return joined_df.groupBy(*SERIES_KEY, "rhythms").agg(level.alias("level"))


def predict(model: DataFrame, targets: DataFrame, date_col: str) -> DataFrame:
    """Add a non-negative ``forecast`` to ``targets``, dropping rows whose series is not in the model."""
    join_keys = [name for name in model.columns if name not in ("level", "rhythms")]
    forecast = F.greatest(
        F.col("level") * F.col("rhythms")[F.weekday(date_col)], F.lit(0.0)
    )
    return targets.join(model, join_keys).select(
        *targets.columns, forecast.alias("forecast")
    )


def backtest(
    df: DataFrame, date_col: str, fit_model: Transform, held_out_days: int
) -> DataFrame:
    """Fit on all but the last ``held_out_days`` calendar days, and return the holdout rows with forecasts.

    ``df`` is materialized once and reused for finding the latest date, training and prediction.
    """
    df = materialize(df)
    latest_date = df.agg(F.max(date_col)).first()[0]
    is_training = F.col(date_col) <= (latest_date or date.max) - timedelta(
        days=held_out_days
    )
    return predict(fit_model(df.filter(is_training)), df.filter(~is_training), date_col)
