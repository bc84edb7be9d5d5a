"""Version history, change feeds and point-in-time totals derived from the raw fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import first_run_date, month_label, month_start
from tillwatch.functions.money import to_cents, total
from tillwatch.functions.scoring import WINDOW_ROWS
from tillwatch.operators.anomalies import chain_trailing_window, score
from tillwatch.operators.dedup import (
    select_dedup_columns,
    first_per_group,
    latest_first_order,
)
from tillwatch.operators.skew import OrderedSlices, join_null_safe, apply_per_group
from tillwatch.schemas import FACT_COLUMNS, SALE_KEY, VERSION_ORDER
from tillwatch.session import materialize


def _count_version_copies(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))


def _build_version_history(
    versions: DataFrame, version_no: Column, successor: Column
) -> DataFrame:
    """Build the history rows. ``successor`` is a struct with the next version's load time, or null for the latest."""
    return versions.withColumns(
        {"version_no": version_no.cast("int"), "successor": successor}
    ).select(
        *FACT_COLUMNS,
        "version_no",
        "copies",
        F.col("successor.load_timestamp").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
    )


def _number_versions(fact: DataFrame) -> DataFrame:
    version_window = Window.partitionBy(*SALE_KEY).orderBy(*VERSION_ORDER)
    successor = F.lead(F.struct("load_timestamp")).over(version_window)
    return _build_version_history(
        _count_version_copies(fact), F.row_number().over(version_window), successor
    )


def _number_versions_in_slices(fact: DataFrame) -> DataFrame:
    """Skew-safe variant of ``_number_versions`` for sales with too many versions to sort in one task."""
    slices = OrderedSlices(_count_version_copies(fact), SALE_KEY, VERSION_ORDER)
    load_time = F.struct("load_timestamp")
    versions = slices.rows_with(
        slices.summaries(F.count("*").alias("size"), F.min(load_time).alias("opening")),
        earlier_versions=F.sum("size").over(slices.across) - F.col("size"),
        next_opening=F.lead("opening").over(slices.across),
    )
    version_no = F.zeroifnull("earlier_versions") + F.row_number().over(slices.within)
    return _build_version_history(
        versions,
        version_no,
        F.coalesce(F.lead(load_time).over(slices.within), "next_opening"),
    )


def sale_versions(fact: DataFrame) -> DataFrame:
    """Return each sale's distinct versions with their version number, copy count and time superseded."""
    return apply_per_group(
        fact, SALE_KEY, _number_versions, hot_transform=_number_versions_in_slices
    )


def classify_duplicates(fact: DataFrame) -> DataFrame:
    """Count each store's duplicate rows by type and compute the excess revenue they add.

    An exact copy repeats a whole row, a resend repeats the values with a different load time, and a
    correction changes a value.
    """

    def aggregate_per_sale(df: DataFrame) -> DataFrame:
        payloads = (
            _count_version_copies(df)
            .groupBy(*(name for name in FACT_COLUMNS if name != "load_timestamp"))
            .agg(
                F.sum("copies").alias("copies"),
                F.count("*").alias("versions"),
                F.max("load_timestamp").alias("load_timestamp"),
            )
        )
        return payloads.groupBy(*SALE_KEY).agg(
            F.sum("copies").alias("copies"),
            F.sum("versions").alias("versions"),
            F.count("*").alias("contents"),
            F.sum(to_cents(payloads.net_sales) * payloads.copies).alias("raw_cents"),
            to_cents(F.max(F.struct("load_timestamp", "net_sales")).net_sales).alias(
                "clean_cents"
            ),
        )

    return (
        apply_per_group(fact, SALE_KEY, aggregate_per_sale)
        .groupBy("store_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("clean_rows"),
            (F.sum("copies") - F.sum("versions")).alias("exact_copies"),
            (F.sum("versions") - F.sum("contents")).alias("resends"),
            (F.sum("contents") - F.count("*")).alias("corrections"),
            ((total("raw_cents") - total("clean_cents")) / 100).alias("excess_revenue"),
        )
    )


def build_change_feed(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changes ``incoming`` makes to the clean sales: INSERT, UPDATE or RESTAMP (load time only).

    Both inputs may contain duplicates. ``history`` only needs to cover the dates in ``incoming``.
    """
    version = F.struct(*VERSION_ORDER)
    existing_versions = history.select(
        *SALE_KEY, version.alias("version"), F.lit(True).alias("known")
    )
    incoming_versions = incoming.select(
        *SALE_KEY, version.alias("version"), F.lit(False).alias("known")
    )

    def get_old_and_new_versions(df: DataFrame) -> DataFrame:
        return df.groupBy(*SALE_KEY).agg(
            F.max(F.when(df.known, df.version)).alias("old"),
            F.max(df.version).alias("new"),
        )

    old, new = F.col("old"), F.col("new")
    same_values = old.dropFields("load_timestamp") == new.dropFields("load_timestamp")
    return (
        apply_per_group(
            existing_versions.unionByName(incoming_versions),
            SALE_KEY,
            get_old_and_new_versions,
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *SALE_KEY,
            F.when(old.isNull(), "INSERT")
            .when(same_values, "RESTAMP")
            .otherwise("UPDATE")
            .alias("change_type"),
            old.net_sales.alias("old_net_sales"),
            new.net_sales.alias("new_net_sales"),
            (F.zeroifnull(new.net_sales) - F.zeroifnull(old.net_sales)).alias(
                "revenue_change"
            ),
        )
    )


def compute_point_in_time_totals(
    fact: DataFrame, period: Column, known_on: Column
) -> DataFrame:
    """Compute each period's clean totals as of each cutoff, without deduplicating once per cutoff.

    ``period`` is derived from the sale date. ``known_on``, the first cutoff at which a row is visible,
    is derived from its load time. Each version contributes its delta from the version it replaces.
    Running sums of the deltas give ``clean_count`` and ``sales`` (null if all amounts are null),
    valid from ``known_on`` until ``known_until``. Rows with a null load time sort last,
    under a null ``known_on``, so a period's final row holds its complete totals.
    """

    def add_previous_values(versions: DataFrame) -> DataFrame:
        latest_per_cutoff = first_per_group(
            versions, [*SALE_KEY, "known_on"], latest_first_order(versions)
        )
        version_window = Window.partitionBy(*SALE_KEY).orderBy(
            F.asc_nulls_last("known_on")
        )
        revisions = latest_per_cutoff.withColumns(
            {
                "replaced": F.lag("net_sales").over(version_window),
                "is_new": F.row_number().over(version_window) == 1,
            }
        )
        return revisions.filter(revisions.known_on.isNotNull() | revisions.is_new)

    versions = select_dedup_columns(fact, ["net_sales"]).withColumn(
        "known_on", known_on
    )
    revisions = apply_per_group(versions, SALE_KEY, add_previous_values)
    deltas = revisions.groupBy(period.alias("period"), "known_on").agg(
        F.count_if("is_new").alias("new_rows"),
        (F.count("net_sales") - F.count("replaced")).alias("new_amounts"),
        (total("net_sales") - total("replaced")).alias("change"),
    )
    running_window = Window.partitionBy("period").orderBy(F.asc_nulls_last("known_on"))
    return deltas.select(
        "period",
        "known_on",
        F.lead("known_on").over(running_window).alias("known_until"),
        F.lead(F.lit(False), default=True).over(running_window).alias("is_final"),
        F.sum("new_rows").over(running_window).alias("clean_count"),
        F.when(
            F.sum("new_amounts").over(running_window) > 0,
            F.sum("change").over(running_window),
        ).alias("sales"),
    )


def _is_valid_as_of(as_of: Column) -> Column:
    return (F.col("known_on") <= as_of) & F.coalesce(
        as_of < F.col("known_until"), F.lit(True)
    )


def monthly_sales_at_month_starts(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly revenue as of the daily run on each month start in the calendar."""
    next_month_start = F.date_add(
        F.last_day(F.date_sub(first_run_date(fact.load_timestamp), 1)), 1
    )
    totals = compute_point_in_time_totals(
        fact.filter(fact.load_timestamp.isNotNull()),
        month_start("date"),
        next_month_start,
    )
    cutoffs = (
        calendar.filter(F.dayofmonth("date") == 1).agg(F.collect_set("date")).scalar()
    )
    return (
        totals.withColumn("cut_offs", cutoffs)
        .withColumn("as_of", F.explode("cut_offs"))
        .filter(_is_valid_as_of(F.col("as_of")))
        .select(
            "as_of",
            month_label("period").alias("month"),
            "clean_count",
            F.zeroifnull("sales").alias("sales"),
        )
    )


def compare_initial_and_final_labels(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each day's final revenue and anomaly label with the initial ones from the next morning's run."""
    calendar_counts = calendar.groupBy(calendar.date.alias("sale_date"), "weekday").agg(
        F.count("*").alias("listings")
    )
    totals = materialize(
        compute_point_in_time_totals(
            fact, F.col("date"), first_run_date(fact.load_timestamp)
        )
        .withColumnRenamed("period", "sale_date")
        .join(calendar_counts, "sale_date")
        .withColumn("daily_sales", F.col("sales") * F.col("listings"))
    )
    final = score(
        totals.filter("is_final").select("sale_date", "weekday", "daily_sales"),
        chain_trailing_window(),
    )
    initial = score(
        _totals_as_of_next_morning(totals), chain_trailing_window("scored_day")
    )
    initial = initial.filter(initial.sale_date == initial.scored_day).select(
        "sale_date",
        "weekday",
        initial.daily_sales.alias("first_sales"),
        initial.anomaly_type.alias("first_type"),
    )
    return join_null_safe(final, initial, ["sale_date", "weekday"], "left").select(
        "sale_date",
        "weekday",
        "daily_sales",
        "anomaly_type",
        "first_sales",
        "first_type",
        (~F.col("first_type").eqNullSafe(F.col("anomaly_type"))).alias("relabelled"),
    )


def _totals_as_of_next_morning(totals: DataFrame) -> DataFrame:
    """For each ``scored_day``, return the totals that can fall in its window, as of the next morning's run.

    That run only scored on-time days, which had data by the next morning. They remain present in all
    later runs, so a date falls out of every window once seven on-time days have followed it.
    """
    is_on_time = F.min("known_on") <= F.date_add("sale_date", 1)
    days = totals.groupBy("sale_date").agg(
        F.coalesce(is_on_time, F.lit(False)).alias("punctual")
    )
    preceding_window = Window.orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.withColumn(
        "slot", F.count(F.when(days.punctual, 1)).over(preceding_window)
    )
    scored_days = days.filter("punctual").select(
        "slot", days.sale_date.alias("scored_day")
    )
    date_slots = days.select(
        "sale_date",
        F.explode(F.sequence(days.slot, days.slot + WINDOW_ROWS - 1)).alias("slot"),
    )
    return (
        date_slots.join(scored_days, "slot")
        .join(totals, "sale_date")
        .filter(_is_valid_as_of(F.date_add("scored_day", 1)))
        .select("scored_day", "sale_date", "weekday", "daily_sales")
    )
