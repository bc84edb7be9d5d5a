"""Data quality stage, with row-level quarantine as an alternative to failing the run."""

import logging

from pyspark.sql import DataFrame

from tillwatch.operators.integrity import find_orphan_ids
from tillwatch.operators.quality import (
    EXTRACT_RULES,
    QualityGateRules,
    RawProfile,
    build_gate_report,
    with_reject_reason,
)
from tillwatch.operators.skew import fits_broadcast
from tillwatch.schemas import FACT_SCHEMA
from tillwatch.session import materialize
from tillwatch.sources.inputs import conform_to_schema
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class GateError(RuntimeError):
    """Raised when raw sales fail a data quality check."""

    def __init__(self, check_name: str, observed: float | None):
        super().__init__(f"quality check {check_name} failed with {observed}")
        self.check_name = check_name


def enforce_gate(
    fact: DataFrame,
    rules: QualityGateRules = EXTRACT_RULES,
    *,
    profile: RawProfile | None = None,
) -> None:
    """Raise a ``GateError`` for the first check that ``fact`` fails. No rows are modified or filtered."""
    for check in sorted(
        build_gate_report(
            conform_to_schema(fact, FACT_SCHEMA), rules, profile=profile
        ).collect()
    ):
        if check.stops_run:
            raise GateError(check.check_name, check.observed)
        log.info("Check %s passed with %s", check.check_name, check.observed)


def run_gate(
    warehouse: Warehouse,
    rules: QualityGateRules = EXTRACT_RULES,
    *,
    require_known_ids: bool = False,
    profile: RawProfile | None = None,
) -> None:
    """Validate the raw fact table, optionally checking referential integrity of its store and product IDs."""
    raw = warehouse.raw.read()
    enforce_gate(raw, rules, profile=profile)
    if require_known_ids:
        orphan_count = find_orphan_ids(
            raw, warehouse.stores.read(), warehouse.products.read()
        ).count()
        if orphan_count:
            raise GateError("unknown_ids", orphan_count)


def quarantine_rows(
    warehouse: Warehouse,
    fact: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Split ``fact`` into ``accepted_sales`` and ``quarantined_sales``, and return the latter."""
    checked_rows = with_reject_reason(fact, calendar, stores, products)
    if not (fits_broadcast(stores) and fits_broadcast(products)):
        # Materialize only for shuffle joins: it costs more than a second scan but less than a second shuffle.
        checked_rows = materialize(checked_rows)
    warehouse.table("accepted_sales").replace(
        checked_rows.filter(checked_rows.reason.isNull()).drop("reason")
    )
    return warehouse.table("quarantined_sales").replace(
        checked_rows.filter(checked_rows.reason.isNotNull())
    )
