"""Incrementally update the raw table, clean table and anomaly results without a full reload.

The sale date is part of the key, so incoming rows can only match existing rows with the same date.
Only inserts and updates are written. The latest version is kept regardless of arrival order, which
makes merges idempotent. If the warehouse has a raw table, each merged batch is appended to it exactly
once, so both tables match the result of a full reload of the same rows.
"""

import logging
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.functions.dates import is_in_dates, timestamp_literal
from tillwatch.functions.money import total
from tillwatch.functions.scoring import DEFAULT_ANOMALY_RULE, AnomalyRule
from tillwatch.jobs.transform import rebuild_results, write_anomaly_results
from tillwatch.operators.anomalies import (
    chain_trailing_window,
    compute_daily_totals,
    score_chain,
)
from tillwatch.operators.dedup import (
    FILTER_KEYS,
    get_latest_versions,
    find_merge_candidates,
    summarize_rows_and_revenue,
    sale_key_hash,
)
from tillwatch.operators.quality import (
    QualityGateRules,
    build_gate_report,
    invalid_value_reason,
)
from tillwatch.operators.reports import unstack_totals
from tillwatch.schemas import FACT_SCHEMA, FACT_COLUMNS, SALE_KEY, VERSION_ORDER
from tillwatch.session import create_literal_df, utc_now
from tillwatch.sources.warehouse import (
    PATCH_COLUMN,
    BatchId,
    CleanTable,
    Table,
    Warehouse,
)

log = logging.getLogger(__name__)

DateSet = set[date | None]

# Maximum number of incoming rows whose keys are broadcast, as 8-byte hashes.
MAX_BROADCAST_KEYS = 2_000_000

# Deliveries follow the same rules as a full extract, but have no minimum row count.
DELIVERY_RULES = QualityGateRules(min_rows=0)

_EFFECTS = (
    "inserted bigint, updated bigint, clean_count bigint, clean_revenue decimal(32,2)"
)
_DELIVERY_LOG = f"checked_at timestamp_ntz, delivery_date date, row_count bigint, failed_check string, {_EFFECTS}"
_RELEASE_LOG = f"released_at timestamp_ntz, delivery_date date, released_rows bigint, still_held bigint, {_EFFECTS}"


def _overflow_safe_sum(number: Column) -> Column:
    """Sum 64-bit integers exactly. Summing three bit slices as longs is much faster than summing decimals."""
    low, middle, high = (F.shiftright(number, shift) for shift in (0, 21, 42))
    bit_slices = {
        0: low.bitwiseAND(2**21 - 1),
        21: middle.bitwiseAND(2**21 - 1),
        42: high,
    }
    return sum(
        F.sum(bits).cast("decimal(19,0)") * Decimal(2**shift)
        for shift, bits in bit_slices.items()
    )


@dataclass(frozen=True)
class Arrivals:
    """Incoming raw sales to merge, with their row count, sale dates and content digest.

    The digest is independent of row order.
    """

    rows: DataFrame
    row_count: int
    days: DateSet
    digest: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Arrivals":
        return cls._summed(rows, cls._per_day(rows).collect())

    @classmethod
    def per_delivery(cls, deliveries: DataFrame) -> dict[date, "Arrivals"]:
        """Split ``deliveries`` by ``delivery_date``, oldest first."""
        daily_stats = (
            cls._per_day(deliveries, "delivery_date").orderBy("delivery_date").collect()
        )
        return {
            delivery_date: cls._summed(
                deliveries.filter(
                    is_in_dates(deliveries.delivery_date, {delivery_date})
                ),
                list(stats),
            )
            for delivery_date, stats in groupby(
                daily_stats, key=lambda row: row.delivery_date
            )
        }

    @staticmethod
    def _per_day(rows: DataFrame, *by: str) -> DataFrame:
        row_hash = F.xxhash64(*FACT_COLUMNS, *map(F.isnull, FACT_COLUMNS))
        grouped = rows.select(*by, "date", row_hash.alias("hash")).groupBy(*by, "date")
        return grouped.agg(
            F.count("*").alias("rows"),
            _overflow_safe_sum(F.col("hash")).alias("digest"),
        )

    @classmethod
    def _summed(cls, rows: DataFrame, days: list) -> "Arrivals":
        row_count = sum(day.rows for day in days)
        digest = sum(int(day.digest) for day in days)
        return cls(rows, row_count, {day.date for day in days}, digest)

    def batch(self, *key_parts: object) -> BatchId:
        """Build a batch ID for idempotent writes from ``key_parts``, the row count and the digest."""
        return BatchId(" ".join(map(str, (*key_parts, self.row_count, self.digest))))


@dataclass(frozen=True)
class MergeResult:
    """Metrics for one merge into the clean table."""

    inserted: int = 0
    updated: int = 0
    revenue_change: Decimal = Decimal(0)


def merge(clean: CleanTable, incoming: Arrivals) -> MergeResult:
    """Upsert the latest incoming versions, appending new sales as regular rows and updates as patches."""
    if not clean.exists():
        clean.replace(create_literal_df(clean.spark, [], FACT_SCHEMA))
    if not incoming.row_count:
        return MergeResult()
    candidates = clean.read_days(incoming.days)
    if incoming.row_count <= MAX_BROADCAST_KEYS:
        key_hashes = F.broadcast(
            incoming.rows.select(sale_key_hash().alias("arriving"))
        )
        candidates = candidates.join(
            key_hashes, sale_key_hash() == F.col("arriving"), "left_semi"
        )
    elif incoming.row_count <= FILTER_KEYS:
        candidates = find_merge_candidates(candidates, incoming.rows)

    old = F.col("old")
    new = F.col("new")
    version = F.struct(*VERSION_ORDER)
    versions_by_key = (
        candidates.select(*SALE_KEY, version.alias("old"))
        .unionByName(
            incoming.rows.select(*SALE_KEY, version.alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*SALE_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
    )
    observation = Observation()
    upserts = versions_by_key.filter(old.isNull() | (new > old)).observe(
        observation,
        F.count_if(old.isNull()).alias("inserted"),
        F.count(old).alias("updated"),
        (total(new.net_sales) - total(old.net_sales)).alias("revenue_change"),
    )
    flagged_upserts = upserts.select(
        *SALE_KEY, "new.*", old.isNotNull().alias(PATCH_COLUMN)
    )
    clean.append(flagged_upserts.select(*FACT_COLUMNS, PATCH_COLUMN))
    return MergeResult(**observation.get)


def upsert(clean: CleanTable, rows: DataFrame) -> DateSet:
    """Merge raw ``rows`` into the clean table only and return their sale dates."""
    incoming = Arrivals.of(rows)
    merge(clean, incoming)
    return incoming.days


def merge_batch(
    warehouse: Warehouse, incoming: Arrivals, batch: BatchId
) -> MergeResult:
    """Merge ``incoming`` and append it to the raw table, if any. No-op if the raw table already contains ``batch``."""
    if warehouse.raw.holds(batch):
        return MergeResult()
    merge_result = merge(warehouse.clean, incoming)
    if warehouse.raw.exists():
        warehouse.raw.append(incoming.rows.select(*FACT_COLUMNS), batch)
    return merge_result


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Merge one ``delivery_date`` at a time, without validation, and return the clean table."""
    for delivery_date, incoming in Arrivals.per_delivery(deliveries).items():
        merge_batch(warehouse, incoming, incoming.batch(delivery_date))
    return warehouse.clean.read()


def _get_clean_table_stats(clean: CleanTable) -> tuple[int, Decimal]:
    """Return the clean table's row count and revenue, using its stored totals if they are up to date."""
    if not clean.exists():
        return 0, Decimal(0)
    if clean.summed_version() != clean.version():
        return summarize_rows_and_revenue(clean.read()).first()
    return (
        unstack_totals(clean.totals.read())["date"]
        .agg(total("row_count"), total("net_sales"))
        .first()
    )


class _MergeAuditLog:
    """Audit table whose last columns hold merge metrics and the clean table's resulting row count and revenue."""

    def __init__(self, table: Table, schema: str, clean: CleanTable):
        self.table, self._schema = table, schema
        self._rows, self._revenue = _get_clean_table_stats(clean)

    def add(self, batch: BatchId, merge_result: MergeResult, *details: object) -> None:
        self._rows += merge_result.inserted
        self._revenue += merge_result.revenue_change
        entry = (
            utc_now(),
            *details,
            merge_result.inserted,
            merge_result.updated,
            self._rows,
            self._revenue,
        )
        self.table.append(
            create_literal_df(self.table.spark, [entry], self._schema), batch
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else create_literal_df(self.table.spark, [], self._schema)
        )


def validate_and_merge_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    rules: QualityGateRules = DELIVERY_RULES,
    after_merge: Callable[[DateSet], object] = lambda days: None,
) -> DataFrame:
    """Merge deliveries that pass the quality gate and quarantine the rest, in full, in ``held_deliveries``.

    A delivery is identified by its date and content: replaying it is a no-op, while different rows for
    the same date count as a new delivery. Each adds one row to ``delivery_log``, which is returned. That
    row is written last, after ``after_merge``, so an interrupted delivery is reprocessed on retry.
    """
    report = build_gate_report(deliveries, rules, by=["delivery_date"])
    failed_checks = dict(
        report.filter("stops_run").select("delivery_date", "check_name").collect()
    )
    audit_log = _MergeAuditLog(
        warehouse.table("delivery_log"), _DELIVERY_LOG, warehouse.clean
    )
    for delivery_date, incoming in Arrivals.per_delivery(deliveries).items():
        failed_check = failed_checks.get(delivery_date)
        merge_result = MergeResult()
        if audit_log.table.holds(
            audit_batch := incoming.batch(delivery_date, failed_check)
        ):
            log.info("The delivery of %s has been handled before", delivery_date)
            continue
        if failed_check:
            log.warning(
                "Holding the delivery of %s, which fails %s",
                delivery_date,
                failed_check,
            )
            rejected_rows = incoming.rows.withColumn(
                "failed_check", F.lit(failed_check)
            )
            warehouse.table("held_deliveries").append(
                rejected_rows, incoming.batch(delivery_date)
            )
        else:
            log.info(
                "Merging the delivery of %s, %d rows", delivery_date, incoming.row_count
            )
            merge_result = merge_batch(
                warehouse, incoming, incoming.batch(delivery_date)
            )
            after_merge(incoming.days)
        audit_log.add(
            audit_batch, merge_result, delivery_date, incoming.row_count, failed_check
        )
    return audit_log.read()


def release_held_deliveries(
    warehouse: Warehouse, after_merge: Callable[[DateSet], object] = lambda days: None
) -> DataFrame:
    """Merge the valid rows of each quarantined delivery, oldest first, and return ``release_log``.

    Rows with a null or negative value stay quarantined; duplicates are allowed. The quarantine table is
    updated last, so an interrupted release rereads the same rows and skips batches it already committed.
    """
    quarantine = warehouse.table("held_deliveries")
    audit_log = _MergeAuditLog(
        warehouse.table("release_log"), _RELEASE_LOG, warehouse.clean
    )
    for delivery_date, delivery in (
        Arrivals.per_delivery(quarantine.read()).items() if quarantine.exists() else ()
    ):
        valid = Arrivals.of(delivery.rows.filter(invalid_value_reason().isNull()))
        merge_result = MergeResult()
        if valid.row_count:
            merge_result = merge_batch(warehouse, valid, valid.batch(delivery_date))
            after_merge(valid.days)
        audit_log.add(
            delivery.batch(delivery_date),
            merge_result,
            delivery_date,
            valid.row_count,
            delivery.row_count - valid.row_count,
        )
        if valid.row_count:
            quarantine.replace_days(
                delivery.rows.filter(invalid_value_reason().isNotNull()),
                {delivery_date},
            )
    return audit_log.read()


def backfill_month(warehouse: Warehouse, raw: DataFrame, month: str) -> DateSet:
    """Rebuild one ``yyyy-MM`` month of the clean table, and the raw table if any, from ``raw``. Return its dates.

    Files for all other months are left untouched.
    """
    first_day = date.fromisoformat(f"{month}-01")
    days = {
        first_day.replace(day=day + 1)
        for day in range(monthrange(first_day.year, first_day.month)[1])
    }
    month_rows = raw.filter(is_in_dates(raw.date, days)).select(*FACT_COLUMNS)
    warehouse.clean.replace_months(get_latest_versions(month_rows), {first_day})
    if warehouse.raw.exists():
        warehouse.raw.replace_months(month_rows, {first_day})
    return days


def refresh_results(
    warehouse: Warehouse,
    calendar: DataFrame,
    days: DateSet,
    run_time: datetime | None = None,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
) -> DataFrame:
    """Update ``anomaly_results`` after the clean rows for ``days`` have changed.

    Only those days are re-aggregated; other totals are reused from the stored results. The changed
    days, and later days whose baseline window includes them, get a new ``run_date``.
    """
    results = warehouse.anomaly_results
    if not results.exists():
        return rebuild_results(warehouse, calendar, run_time, rule)
    columns = ["sale_date", "weekday", "daily_sales"]
    unchanged = (
        results.read()
        .filter(~is_in_dates(F.col("sale_date"), days))
        .select("run_date", *columns)
    )
    totals = unchanged.unionByName(
        compute_daily_totals(warehouse.clean.read_days(days), calendar),
        allowMissingColumns=True,
    )
    is_affected = F.bool_or(F.isnull("run_date")).over(
        chain_trailing_window(window_rows=rule.window_rows)
    )
    run_date = F.when(is_affected, timestamp_literal(run_time or utc_now())).otherwise(
        F.col("run_date")
    )
    return write_anomaly_results(
        warehouse, score_chain(totals.withColumn("run_date", run_date), rule)
    )
