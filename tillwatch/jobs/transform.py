"""Transform stage: write the deduplicated fact table, then score daily revenue for anomalies."""

import logging
from collections.abc import Callable
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame

from tillwatch.functions.dates import timestamp_literal
from tillwatch.functions.scoring import DEFAULT_ANOMALY_RULE, AnomalyRule
from tillwatch.operators.anomalies import (
    compute_daily_totals,
    summarize_impact_by_type,
    score_chain,
)
from tillwatch.operators.dedup import reconcile, drop_superseded_versions
from tillwatch.operators.quality import RawProfile
from tillwatch.session import utc_now
from tillwatch.sources.warehouse import CleanTable, Warehouse

log = logging.getLogger(__name__)


def rebuild_clean(
    warehouse: Warehouse, raw: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Overwrite the clean table with the latest version of each sale in ``raw``."""
    return warehouse.clean.replace(drop_superseded_versions(raw, duplicate_keys))


def write_anomaly_results(warehouse: Warehouse, scored: DataFrame) -> DataFrame:
    """Overwrite ``anomaly_results``. Amounts are cast to ``decimal(15,2)``, so an overflow fails the write."""
    amount_columns = {
        name: scored[name].cast("decimal(15,2)")
        for name in ("daily_sales", "rolling_7day")
    }
    return warehouse.anomaly_results.replace(scored.withColumns(amount_columns))


def rebuild_results(
    warehouse: Warehouse,
    calendar: DataFrame,
    run_time: datetime | None = None,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
    *,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Rebuild ``anomaly_results`` from the stored clean table, with the same ``run_date`` on every row.

    Callers that already have the table's rows or its daily totals can pass them as ``clean``.
    """
    scored = score_chain(
        compute_daily_totals(
            warehouse.clean.read() if clean is None else clean, calendar
        ),
        rule,
    )
    run_date = timestamp_literal(run_time or utc_now()).alias("run_date")
    return write_anomaly_results(warehouse, scored.select(run_date, "*"))


def run_transform(
    warehouse: Warehouse,
    raw: DataFrame,
    calendar: DataFrame,
    run_time: datetime | None = None,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
    *,
    profile: RawProfile | None = None,
    sum_per_date: Callable[[CleanTable], DataFrame] | None = None,
    ensure_clean: Callable[[Callable[[], DataFrame]], DataFrame] = call,
) -> DataFrame:
    """Rebuild the clean and results tables, log the impact of duplicates and anomalies, and return the results.

    To share work between stages, ``profile`` supplies the duplicate keys and totals of ``raw``, and
    ``sum_per_date`` supplies the new clean table's ``net_sales`` and ``row_count`` per date.
    ``ensure_clean`` takes the rebuild callback and returns the clean rows, so a retry can reuse those already written.
    """
    clean = ensure_clean(
        lambda: rebuild_clean(
            warehouse, raw, profile.doubtful_keys if profile else None
        )
    )
    if sum_per_date:
        clean = sum_per_date(warehouse.clean)
    results = rebuild_results(warehouse, calendar, run_time, rule, clean=clean)
    for row in reconcile(profile.totals if profile else raw, clean).collect():
        log.info("%s: %d rows, revenue %s, %d duplicates inflating it by %s%%", *row)
    for row in summarize_impact_by_type(results).collect():
        log.info("%s: %d days, impact %s", *row)
    return results
