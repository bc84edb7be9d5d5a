"""Referential integrity checks between the fact and dimension tables, and their impact on reports."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import total
from tillwatch.operators.calendar import filter_to_calendar, number_distinct_days
from tillwatch.operators.conforming import find_canonical_spellings
from tillwatch.operators.reports import compute_totals_per_key


def find_orphan_ids(
    fact: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find store and product ids missing from their dimensions, with the affected row count and revenue."""

    def find_orphans(dimension_name: str, key: str, dimension: DataFrame) -> DataFrame:
        key_stats = fact.groupBy(key).agg(
            F.count("*").alias("row_count"),
            total("net_sales").alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        unmatched = key_stats.join(dimension, key, "left_anti").withColumnRenamed(
            key, "missing_id"
        )
        return unmatched.select(F.lit(dimension_name).alias("dimension"), "*")

    return find_orphans("store", "store_id", stores).unionByName(
        find_orphans("product", "product_id", products)
    )


def find_duplicate_dimension_keys(
    clean: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find duplicate dimension keys and the revenue that each overcounts through join fan-out."""
    totals = compute_totals_per_key(clean)

    def find_duplicates(
        dimension_name: str, key: str, dimension: DataFrame
    ) -> DataFrame:
        key_counts = (
            dimension.dropna(subset=key)
            .groupBy(key)
            .agg(
                F.count("*").alias("copies"),
                F.count_distinct(F.struct(*dimension.columns)).alias("variants"),
            )
        )
        return (
            key_counts.filter(key_counts.copies > 1)
            .join(totals[key], key, "left")
            .select(
                F.lit(dimension_name).alias("dimension"),
                F.col(key).cast("string").alias("key_value"),
                "copies",
                "variants",
                F.coalesce("row_count", F.lit(0)).alias("clean_rows"),
                ((key_counts.copies - 1) * F.coalesce("net_sales", F.lit(0))).alias(
                    "extra_revenue"
                ),
            )
        )

    return (
        find_duplicates("date", "date", calendar)
        .unionByName(find_duplicates("store", "store_id", stores))
        .unionByName(find_duplicates("product", "product_id", products))
    )


def reconcile_section_totals(
    clean: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile each dashboard section to clean revenue, accounting for rows its join drops or duplicates."""
    totals = compute_totals_per_key(clean)

    def with_match_counts(key: str, dimension: DataFrame) -> DataFrame:
        match_counts = dimension.groupBy(key).agg(F.count("*").alias("matches"))
        return totals[key].join(match_counts, key, "left").fillna({"matches": 0})

    def reconcile(key_totals: DataFrame, *sections: str) -> DataFrame:
        sales = F.col("net_sales")
        matches = F.col("matches")
        return key_totals.agg(
            total(sales).alias("clean_revenue"),
            total(F.when(matches == 0, F.col("row_count"))).alias("dropped_rows"),
            total(F.when(matches == 0, sales)).alias("dropped_revenue"),
            total(F.when(matches > 0, sales * (matches - 1))).alias("repeated_revenue"),
            total(sales * matches).alias("report_revenue"),
        ).select(F.explode(F.lit(list(sections))).alias("section"), "*")

    reconciliations = [
        reconcile(with_match_counts("date", calendar), "timeline"),
        reconcile(with_match_counts("store_id", stores), "store_data", "region_data"),
        reconcile(with_match_counts("product_id", products), "cat_data"),
        reconcile(totals["date"].withColumn("matches", F.lit(1)), "monthly_data"),
    ]
    return reduce(DataFrame.unionByName, reconciliations)


def find_spelling_variants(
    clean: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find regions and categories that differ from a more common ``usual_spelling`` only in case or surrounding spaces.

    Reports group by exact string value, so each variant's ``sales`` appear in a separate row.
    """
    totals = compute_totals_per_key(clean)

    def find_variants(attribute: str, key: str, dimension: DataFrame) -> DataFrame:
        spellings = dimension.select(key, F.col(attribute).alias("spelling"))
        sales = (
            spellings.join(totals[key], key, "left")
            .groupBy("spelling")
            .agg(total("net_sales").alias("sales"))
        )
        return (
            find_canonical_spellings(dimension, attribute)
            .filter(F.col("spelling") != F.col("usual_spelling"))
            .join(sales, "spelling")
            .select(
                F.lit(attribute).alias("attribute"),
                "spelling",
                "usual_spelling",
                "listings",
                "sales",
            )
        )

    return find_variants("region", "store_id", stores).unionByName(
        find_variants("category", "product_id", products)
    )


def find_reporting_gaps(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days with no data from a store that had previously reported.

    Gaps are derived from each store's consecutive report dates, so missing days are never enumerated.
    """
    date_window = Window.orderBy("date")
    trading_days = number_distinct_days(
        filter_to_calendar(fact.select("date").distinct(), calendar)
    ).withColumns(
        {
            "day_before": F.lag("date").over(date_window),
            "day_after": F.lead("date").over(date_window),
            "last_day": F.max("date").over(Window.partitionBy()),
            "last_day_no": F.max("day_no").over(Window.partitionBy()),
        }
    )
    store_window = Window.partitionBy("store_id").orderBy("day_no")
    next_report_day_no = F.lead("day_no").over(store_window)
    report_dates = fact.select("store_id", "date").dropna().distinct()
    # Safe to broadcast: trading_days has at most one row per date.
    gaps = report_dates.join(F.broadcast(trading_days), "date").select(
        "store_id",
        F.col("day_after").alias("first_missing"),
        F.coalesce(F.lead("day_before").over(store_window), "last_day").alias(
            "last_missing"
        ),
        (F.coalesce(next_report_day_no - 1, "last_day_no") - F.col("day_no"))
        .cast("long")
        .alias("days_missing"),
        next_report_day_no.isNull().alias("still_silent"),
    )
    return gaps.filter(gaps.days_missing > 0)
