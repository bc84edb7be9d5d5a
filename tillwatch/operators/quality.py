"""Data quality checks on raw sales, before deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import percent, total
from tillwatch.operators.skew import fits_broadcast, join_lookup, apply_per_group
from tillwatch.schemas import FACT_COLUMNS, MEASURES, REQUIRED_COLUMNS, SALE_KEY
from tillwatch.session import materialize


@dataclass(frozen=True)
class QualityGateRules:
    """Quality gate thresholds for raw sales. The defaults apply to a full extract."""

    min_rows: int = 1000
    max_duplicate_pct: float = 5
    allow_zero: bool = True

    def few_duplicates(self, duplicate_count: Column, row_count: Column) -> Column:
        return duplicate_count * 100 <= row_count * Decimal(str(self.max_duplicate_pct))


EXTRACT_RULES = QualityGateRules()


def has_null() -> Column:
    """Return whether any required column is null."""
    return reduce(or_, (F.col(name).isNull() for name in REQUIRED_COLUMNS))


def has_negative() -> Column:
    """Return whether any measure is negative. The result is never null."""
    return F.coalesce(reduce(or_, (F.col(name) < 0 for name in MEASURES)), F.lit(False))


def invalid_value_reason() -> Column:
    """Return NULL_VALUE or NEGATIVE_VALUE if row-level validation fails, otherwise null."""
    return F.when(has_null(), "NULL_VALUE").when(has_negative(), "NEGATIVE_VALUE")


def _count_rows_per_key(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per sale key within each ``by`` group.

    Keys are nearly unique, so large tables skip map-side aggregation to avoid spilling.
    """

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, *SALE_KEY).agg(F.count("*").alias("copies"))

    keys = fact.select(*dict.fromkeys([*by, *SALE_KEY]))
    return (
        count_by_key(keys)
        if fits_broadcast(keys)
        else apply_per_group(keys, ["date", "store_id"], count_by_key)
    )


def _find_duplicate_or_null_keys(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count in ``copies``."""
    return _count_rows_per_key(fact, by).filter(
        reduce(or_, map(F.isnull, SALE_KEY), F.col("copies") > 1)
    )


def _compute_measure_stats(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, total ``net_sales``, and each measure's null count and minimum."""
    return fact.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.sum("net_sales").alias("net_sales"),
        *(F.count_if(F.isnull(name)).alias(f"null_{name}") for name in MEASURES),
        *(F.min(name).alias(f"min_{name}") for name in MEASURES),
    )


class RawProfile:
    """Raw sales statistics shared by the quality gate and downstream stages. Each is computed lazily and cached."""

    def __init__(self, fact: DataFrame):
        self._fact = fact

    @cached_property
    def doubtful_keys(self) -> DataFrame:
        return materialize(_find_duplicate_or_null_keys(self._fact))

    @cached_property
    def totals(self) -> DataFrame:
        return materialize(_compute_measure_stats(self._fact))


def _compute_gate_stats(
    fact: DataFrame, by: Sequence[str], profile: RawProfile | None
) -> DataFrame:
    """Compute the quality gate metrics. Each column is scanned once and only keys are shuffled."""
    key_counts = (
        profile.doubtful_keys if profile else _find_duplicate_or_null_keys(fact, by)
    )
    measure_stats = profile.totals if profile else _compute_measure_stats(fact, by)
    combined = key_counts.unionByName(measure_stats, allowMissingColumns=True)
    return combined.groupBy(*by).agg(
        total(F.col("copies") - 1).alias("surplus_rows"),
        *(
            total(F.when(F.isnull(name), F.col("copies"))).alias(f"null_{name}")
            for name in SALE_KEY
        ),
        *(F.max(name).alias(name) for name in measure_stats.columns if name not in by),
    )


def build_gate_report(
    fact: DataFrame,
    rules: QualityGateRules = EXTRACT_RULES,
    by: Sequence[str] = (),
    *,
    profile: RawProfile | None = None,
) -> DataFrame:
    """Evaluate the nine quality gate checks on all of ``fact`` or on each ``by`` group.

    All nine are always reported. A check with no observed value fails, and ``stops_run`` marks the
    first failure. A ``profile`` of ``fact`` can only be used when ``by`` is empty.
    """
    row_count = F.col("row_count")
    duplicate_count = F.col("surplus_rows")
    null_count_cols = [f"null_{name}" for name in REQUIRED_COLUMNS]
    min_cols = [f"min_{name}" for name in MEASURES]
    checks = [
        ("row_count", row_count, row_count >= rules.min_rows),
        *((name, F.col(name), F.col(name) == 0) for name in null_count_cols),
        *(
            (
                name,
                F.col(name),
                F.col(name) >= 0 if rules.allow_zero else F.col(name) > 0,
            )
            for name in min_cols
        ),
        (
            "duplicate_rate",
            percent(duplicate_count, row_count),
            (row_count > 0) & rules.few_duplicates(duplicate_count, row_count),
        ),
    ]
    check_results = [
        F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(name).alias("check_name"),
            observed.cast("double").alias("observed"),
            F.coalesce(condition, F.lit(False)).alias("passed"),
        )
        for check_no, (name, observed, condition) in enumerate(checks, start=1)
    ]
    return (
        _compute_gate_stats(fact, by, profile)
        .select(*by, F.array(*check_results).alias("outcomes"))
        .select("*", F.inline("outcomes"))
        .withColumn(
            "stops_run", F.col("check_no") == F.array_position("outcomes.passed", False)
        )
        .drop("outcomes")
    )


def summarize_duplicates(fact: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, distinct sale keys and duplicates, plus the duplicate percentage."""
    counts = fact.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*SALE_KEY)).alias("key_count"),
    )
    duplicate_count = counts.row_count - counts.key_count
    return counts.withColumns(
        {
            "surplus_rows": duplicate_count,
            "duplicate_pct": percent(duplicate_count, counts.row_count),
        }
    )


def build_positivity_report(fact: DataFrame) -> DataFrame:
    """Count zero, negative and null rows per measure, and check that its minimum is positive."""
    measure_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name) == 0).alias("zero_rows"),
            F.count_if(F.col(name) < 0).alias("negative_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.min(name).cast("double").alias("minimum"),
            F.coalesce(F.min(name) > 0, F.lit(False)).alias("passed"),
        )
        for name in MEASURES
    ]
    return fact.agg(F.array(*measure_stats).alias("lines")).select(F.inline("lines"))


def profile_columns(fact: DataFrame) -> DataFrame:
    """Return each fact column's row, null and exact distinct counts, with its min and max as strings."""

    def format_value(name: str, value: Column) -> Column:
        text = value.cast("string")
        return F.substring_index(text, ".", 1) if name == "load_timestamp" else text

    def profile_column(name: str) -> DataFrame:
        value_counts = fact.groupBy(name).agg(F.count("*").alias("copies"))
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            total("copies").alias("row_count"),
            total(F.when(F.isnull(name), value_counts.copies)).alias("null_count"),
            F.count(name).alias("distinct_count"),
            format_value(name, F.min(name)).alias("min_value"),
            format_value(name, F.max(name)).alias("max_value"),
        )

    # Parquet is columnar, so seven single-column scans read no more data than one full scan.
    return reduce(DataFrame.unionByName, map(profile_column, FACT_COLUMNS))


def with_reject_reason(
    fact: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the row's first validation failure, or null if the row is valid."""

    def build_key_lookup(dimension: DataFrame, key: str) -> DataFrame:
        return dimension.select(key).distinct().withColumn(f"known_{key}", F.lit(True))

    # Safe to broadcast: the lookup has one row per date.
    flagged = fact.join(F.broadcast(build_key_lookup(calendar, "date")), "date", "left")
    # Salt with the input partition id, since raw data may contain any number of otherwise identical rows.
    flagged = flagged.withColumn("reader", F.spark_partition_id())
    for dimension, key in ((stores, "store_id"), (products, "product_id")):
        flagged = join_lookup(
            flagged,
            build_key_lookup(dimension, key),
            [key],
            "left",
            spread_by=[*SALE_KEY, "reader"],
        )
    reason = (
        invalid_value_reason()
        .when(F.isnull("known_store_id"), "UNKNOWN_STORE")
        .when(F.isnull("known_product_id"), "UNKNOWN_PRODUCT")
        .when(F.isnull("known_date"), "UNKNOWN_DATE")
    )
    return flagged.select(*fact.columns, reason.alias("reason"))
