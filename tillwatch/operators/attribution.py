"""Attribute chain-wide revenue spikes and drops to stores, locations and products.

A slice's contribution is its revenue that day minus its mean over the chain's trailing window, with
missing days counted as 0. Contributions of slices that partition the sales sum to the chain's excess.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import is_in_dates
from tillwatch.functions.money import percent, ratio, to_cents, total
from tillwatch.functions.scoring import NORMAL, SPIKE, Comparison
from tillwatch.operators.anomalies import compare_to_baseline, trailing_window
from tillwatch.operators.calendar import filter_to_calendar
from tillwatch.operators.dedup import first_per_group
from tillwatch.operators.dimensions import join_dimension
from tillwatch.schemas import SERIES_KEY
from tillwatch.session import create_literal_df, materialize

# Dimension combinations evaluated by the root cause search.
SLICE_KEYS = (
    ("region",),
    ("category",),
    ("city",),
    ("region", "category"),
    ("store_id",),
    ("product_id",),
)
_ATTRIBUTES = ("region", "city", "store_id", "category", "product_id")

# A deviation is broad if stores, categories and products covering these shares of the baseline deviated at
# least half as much. Individual products are so noisy that only about half follow even a chain-wide shift.
_BROAD_SHARE_THRESHOLDS = {"store_id": 0.5, "category": 0.5, "product_id": 0.25}

# Chain-level columns that describe an anomalous day.
_DAY_COLUMNS = (
    "sale_date",
    "anomaly_type",
    "frame_rows",
    "chain_frame_cents",
    "chain_excess",
)


def _expand_anomaly_windows(sales: DataFrame) -> DataFrame:
    """Return one row per ``date`` in the trailing window of each anomalous ``sale_date``."""
    totals = sales.groupBy(F.col("date").alias("sale_date")).agg(
        F.sum("net_sales").alias("daily_sales")
    )
    windowed, chain = compare_to_baseline(totals, trailing_window([]))
    return (
        windowed.withColumn(
            "dates", F.collect_list("sale_date").over(trailing_window([]))
        )
        .filter(chain.label() != NORMAL)
        .select(
            "sale_date",
            chain.label().alias("anomaly_type"),
            "frame_rows",
            chain.frame_cents.alias("chain_frame_cents"),
            chain.scaled_excess.alias("chain_excess"),
            F.explode("dates").alias("date"),
        )
    )


def _compute_slice_metrics(
    sales: DataFrame, anomaly_windows: DataFrame, slice_key: Sequence[str]
) -> DataFrame:
    """Aggregate the metrics that ``Comparison.of_columns`` reads, per anomalous day and slice."""
    cents = to_cents(F.col("net_sales"))
    # The windows hold at most seven rows per calendar day, which bounds the broadcast size.
    return (
        sales.join(F.broadcast(anomaly_windows), "date")
        .groupBy(*_DAY_COLUMNS, *slice_key)
        .agg(
            total(F.when(F.col("date") == F.col("sale_date"), cents)).alias("cents"),
            F.sum(cents).alias("frame_cents"),
        )
    )


def _share_of_excess(scaled_excess: Column) -> Column:
    return percent(scaled_excess.cast("double"), F.col("chain_excess"))


def compute_daily_store_sales(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum ``net_sales`` per store and calendar date. Null store ids are kept so chain totals stay complete."""
    valid_sales = filter_to_calendar(
        clean.filter(clean.net_sales.isNotNull()), calendar
    )
    return valid_sales.groupBy("store_id", "date").agg(
        F.sum("net_sales").alias("net_sales")
    )


def find_top_contributing_stores(store_sales: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` stores by contribution to each anomalous day, from ``compute_daily_store_sales``."""
    sales = materialize(store_sales)
    comparison = Comparison.of_columns()
    stores = _compute_slice_metrics(
        sales.filter(sales.store_id.isNotNull()),
        _expand_anomaly_windows(sales),
        ["store_id"],
    )
    impact = F.when(F.col("anomaly_type") == SPIKE, comparison.scaled_excess).otherwise(
        -comparison.scaled_excess
    )
    rank = F.row_number().over(
        Window.partitionBy("sale_date").orderBy(impact.desc(), "store_id")
    )
    return stores.select(
        "sale_date",
        "anomaly_type",
        rank.alias("driver_rank"),
        "store_id",
        comparison.excess().alias("contribution"),
        _share_of_excess(comparison.scaled_excess).alias("share_pct"),
    ).filter(F.col("driver_rank") <= top)


def _build_store_product_cells(
    clean: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute metrics per store, product and anomalous day, joined to the deduplicated dimensions."""

    def dedup_dimension(dimension: DataFrame, key: str, *attributes: str) -> DataFrame:
        return first_per_group(
            dimension.select(key, *attributes),
            [key],
            [*map(F.asc_nulls_last, attributes)],
        )

    sales = filter_to_calendar(clean.filter(clean.net_sales.isNotNull()), calendar)
    cells = _compute_slice_metrics(sales, _expand_anomaly_windows(sales), SERIES_KEY)
    cells = join_dimension(
        cells, dedup_dimension(stores, "store_id", "region", "city"), "store_id", "left"
    )
    return join_dimension(
        cells, dedup_dimension(products, "product_id", "category"), "product_id", "left"
    )


def _metric_sums() -> list[Column]:
    return [F.sum("cents").alias("cents"), F.sum("frame_cents").alias("frame_cents")]


def _share_of_baseline() -> Column:
    return percent(F.col("frame_cents").cast("double"), F.col("chain_frame_cents"))


def _aggregate_slices_with_totals(
    cells: DataFrame, slice_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate metrics per slice and add ``rest_excess`` and ``rest_frame``, the day's totals over ``cells``."""
    attributes = [
        name
        for name in _ATTRIBUTES
        if any(name in slice_key for slice_key in slice_keys)
    ]
    grouped_by = F.array_compact(
        F.array(*(F.when(F.grouping(name) == 0, name) for name in attributes))
    )
    groupings = [[*_DAY_COLUMNS, *slice_key] for slice_key in slice_keys]
    slices = cells.groupingSets(groupings, *_DAY_COLUMNS, *attributes).agg(
        grouped_by.alias("fixed"), *_metric_sums()
    )
    daily_totals = cells.groupBy("sale_date").agg(
        F.sum(Comparison.of_columns().scaled_excess).alias("rest_excess"),
        F.sum("frame_cents").alias("rest_frame"),
    )
    # There is one row per calendar day, which bounds the broadcast size.
    return slices.join(F.broadcast(daily_totals), "sale_date")


def _relative_deviation(scaled_excess: Column, frame_cents: Column) -> Column:
    """Return the excess relative to its baseline, positive when it has the same sign as the chain's excess."""
    return ratio(scaled_excess, frame_cents) * F.signum("chain_excess")


def _find_most_explanatory_slices(
    cells: DataFrame, contrast: float, min_share_pct: float
) -> DataFrame:
    """Return each day's highest-gain slice, plus slices on the same dimensions with over half its gain.

    Gain is the baseline-weighted sum of squares between the slice and all other cells, as in a regression
    tree. It peaks when a slice covers exactly the affected cells, regardless of the slice's size.
    """
    excess = Comparison.of_columns().scaled_excess
    weight = F.col("frame_cents")
    other_weight = F.col("rest_frame") - weight
    slice_dev = _relative_deviation(excess, weight)
    other_dev = _relative_deviation(F.col("rest_excess") - excess, other_weight)
    net_excess = (slice_dev - F.greatest(other_dev, F.lit(0.0))) * weight
    # Also compare against the whole chain; otherwise normal slices look anomalous once causes are removed.
    reference_dev = F.greatest(
        other_dev,
        _relative_deviation(
            F.col("chain_excess") - excess, F.col("chain_frame_cents") - weight
        ),
    )
    is_outlier = (slice_dev >= contrast * reference_dev) & (
        percent(net_excess, F.abs("chain_excess")) >= min_share_pct
    )
    has_material_residual = _share_of_excess(F.col("rest_excess")) >= min_share_pct
    candidates = (
        _aggregate_slices_with_totals(cells, SLICE_KEYS)
        .filter((weight > 0) & (other_weight > 0) & is_outlier & has_material_residual)
        .withColumn(
            "gain",
            (slice_dev - other_dev) ** 2
            * weight
            * ratio(other_weight, F.col("rest_frame")),
        )
    )
    gain_window = Window.partitionBy("sale_date").orderBy(
        F.desc("gain"), F.size("fixed"), "fixed", *_ATTRIBUTES
    )
    best = F.first(F.struct("fixed", "gain")).over(gain_window)
    is_peer = (F.col("fixed") == best["fixed"]) & (2 * F.col("gain") > best["gain"])
    # This many slices are enough to explain a whole day; any others can be selected in the next pass.
    max_slices = max(int(100 / min_share_pct), 1)
    ranked = candidates.withColumn("place", F.row_number().over(gain_window)).filter(
        F.col("place") <= max_slices
    )
    selected = ranked.withColumn("is_peer", is_peer).filter("is_peer")
    return selected.select(
        *_DAY_COLUMNS, "fixed", *_ATTRIBUTES, "cents", "frame_cents", "place"
    )


def _summarize_residuals(cells: DataFrame) -> DataFrame:
    """Aggregate ``cells`` per day and flag broad deviations with ``is_broad``."""
    slices = _aggregate_slices_with_totals(
        cells, [(name,) for name in _BROAD_SHARE_THRESHOLDS]
    )
    residual_dev = ratio(F.col("rest_excess"), F.col("rest_frame"))
    is_aligned = (
        F.try_divide(
            ratio(Comparison.of_columns().scaled_excess, F.col("frame_cents")),
            residual_dev,
        )
        >= 0.5
    )
    per_dimension = slices.groupBy(*_DAY_COLUMNS, F.col("fixed")[0].alias("name")).agg(
        *_metric_sums(), total(F.when(is_aligned, F.col("frame_cents"))).alias("along")
    )
    threshold = F.coalesce(
        *(
            F.when(F.col("name") == name, share)
            for name, share in _BROAD_SHARE_THRESHOLDS.items()
        )
    )
    is_broad = F.bool_and(ratio(F.col("along"), F.col("frame_cents")) > threshold)
    return per_dimension.groupBy(*_DAY_COLUMNS, "cents", "frame_cents").agg(
        is_broad.alias("is_broad")
    )


def _exclude_covered_cells(cells: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the cells not covered by any of the same day's ``slices``."""
    cause = F.col("taken")
    matches = [
        ~F.array_contains(cause.fixed, name) | cause[name].eqNullSafe(F.col(name))
        for name in _ATTRIBUTES
    ]
    # There are only a few slices per calendar day, which bounds the broadcast size.
    slice_structs = F.broadcast(slices.select(F.struct("*").alias("taken")))
    return cells.join(
        slice_structs, [cause.sale_date == F.col("sale_date"), *matches], "left_anti"
    )


def find_root_causes(
    clean: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    contrast: float = 2,
    min_share_pct: float = 5,
) -> DataFrame:
    """Find the slices, across all slice keys, that explain each anomalous day's excess.

    A slice is a cause if its relative deviation is at least ``contrast`` times that of the sales outside
    it, and the difference is at least ``min_share_pct`` of the day's excess. Each pass greedily selects
    the highest-gain slices and removes their sales, so overlaps are not double-counted. The search runs
    for all days at once and repeats on the remaining sales until no slice qualifies.

    A final row holds the residual, if it is material or the day has no causes. Its slicing is 'chain' if
    the deviation is broad, and 'unexplained' if it is scattered over slices too small to report.
    """
    comparison = Comparison.of_columns()
    share = _share_of_excess(comparison.scaled_excess)
    cells = materialize(_build_store_product_cells(clean, calendar, stores, products))
    cause_rows, remaining = [], cells
    for search_pass in itertools.count():
        best = _find_most_explanatory_slices(
            remaining, contrast, min_share_pct
        ).withColumn("search_pass", F.lit(search_pass))
        new_rows = best.collect()
        cause_rows += new_rows
        causes = create_literal_df(
            cells.sparkSession, cause_rows, best.schema.toNullable()
        )
        if not new_rows:
            break
        remaining = _exclude_covered_cells(
            cells.filter(
                is_in_dates(cells.sale_date, {row.sale_date for row in new_rows})
            ),
            causes,
        )

    has_causes = is_in_dates(
        F.col("sale_date"), {cause.sale_date for cause in cause_rows}
    )
    residuals = _summarize_residuals(_exclude_covered_cells(cells, causes)).filter(
        ~has_causes | (F.abs(share) >= min_share_pct)
    )

    rank_window = Window.partitionBy("sale_date").orderBy(
        F.asc_nulls_last("search_pass"), "place"
    )
    is_residual = F.isnull("fixed")
    residual_type = F.when(F.col("is_broad"), "chain").otherwise("unexplained")
    values = [
        F.when(
            F.array_contains("fixed", name),
            F.coalesce(F.col(name).cast("string"), F.lit("(unknown)")),
        )
        for name in _ATTRIBUTES
    ]
    return causes.unionByName(residuals, allowMissingColumns=True).select(
        "sale_date",
        "anomaly_type",
        F.row_number().over(rank_window).alias("cause_rank"),
        F.when(is_residual, residual_type)
        .otherwise(F.array_join("fixed", " / "))
        .alias("slicing"),
        F.when(is_residual, "all other sales")
        .otherwise(F.concat_ws(" / ", *values))
        .alias("slice"),
        (comparison.cents / 100).alias("sales"),
        comparison.baseline().alias("baseline"),
        comparison.excess().alias("contribution"),
        share.alias("share_pct"),
        _share_of_excess(F.sum(comparison.scaled_excess).over(rank_window)).alias(
            "cumulative_pct"
        ),
        _share_of_baseline().alias("baseline_share_pct"),
    )
