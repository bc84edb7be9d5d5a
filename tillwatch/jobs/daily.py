"""Daily job: ingest, quality gate, transform and export. Each stage reads the output persisted upstream."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cache, partial

from pyspark.sql import DataFrame

from tillwatch.functions.scoring import DEFAULT_ANOMALY_RULE, AnomalyRule
from tillwatch.jobs.export import run_export, get_daily_totals
from tillwatch.jobs.gate import GateError, run_gate
from tillwatch.jobs.incremental import (
    DateSet,
    validate_and_merge_deliveries,
    refresh_results,
)
from tillwatch.jobs.ingest import csv_sources, reload_tables
from tillwatch.jobs.transform import run_transform
from tillwatch.operators.quality import EXTRACT_RULES, QualityGateRules, RawProfile
from tillwatch.schemas import STAR_SCHEMA
from tillwatch.session import utc_now
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingest", "dq_checks", "transform", "export")
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Each stage gets an initial attempt and one retry.
MAX_ATTEMPTS = 2


class SupersededRunError(RuntimeError):
    """Raised when resuming a run would publish sales that its quality gate never validated."""


@dataclass(frozen=True)
class Settings:
    """Configuration for a daily run."""

    gate: QualityGateRules = EXTRACT_RULES
    require_known_ids: bool = False
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE
    multiline: bool | None = None


@dataclass
class StageOutcome:
    """Execution status of one stage in a run."""

    stage: str
    status: str = SKIPPED
    attempts: int = 0
    error: str | None = None
    failed_check: str | None = None


def succeeded(outcomes: list[StageOutcome]) -> bool:
    return all(outcome.status == SUCCESS for outcome in outcomes)


def new_run_id() -> str:
    return f"{utc_now():%Y%m%dT%H%M%S%f}"


def _build_stages(
    warehouse: Warehouse, csv_folder: str, settings: Settings, run_record: "_RunRecord"
) -> dict[str, Callable[[], object]]:
    sources = csv_sources(warehouse.spark, csv_folder, multiline=settings.multiline)
    raw, calendar = warehouse.raw, warehouse.calendar
    # Build the profile lazily so that it reads the raw table only after this run's ingest.
    get_profile = cache(lambda: RawProfile(raw.read()))
    return {
        "ingest": lambda: reload_tables(warehouse, sources),
        "dq_checks": lambda: run_gate(
            warehouse,
            settings.gate,
            require_known_ids=settings.require_known_ids,
            profile=get_profile(),
        ),
        "transform": lambda: run_transform(
            warehouse,
            raw.read(),
            calendar.read(),
            rule=settings.rule,
            profile=get_profile(),
            sum_per_date=get_daily_totals,
            ensure_clean=run_record.ensure_clean,
        ),
        "export": lambda: run_export(warehouse, profile=get_profile()),
    }


class _RunRecord:
    """Run state, persisted in the warehouse so that it survives a process restart."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._warehouse = warehouse
        self._file = warehouse.root / f"_runs/{run_id}.json"
        self.outcomes = [StageOutcome(name) for name in STAGES]
        self._clean_version: int | None = None
        if self._file.exists():
            state = json.loads(self._file.read_text())
            self.outcomes = [StageOutcome(**outcome) for outcome in state["outcomes"]]
            self._clean_version = state.get("clean_version")
            resuming_after_ingest = self.outcomes[
                0
            ].status == SUCCESS and not succeeded(self.outcomes)
            if (
                resuming_after_ingest
                and state["input_versions"] != self._input_versions()
            ):
                raise SupersededRunError(
                    f"The tables that run {run_id} loaded have been replaced since."
                )

    def _input_versions(self) -> dict[str, int]:
        return {name: self._warehouse.table(name).version() for name in STAR_SCHEMA}

    def ensure_clean(self, rebuild: Callable[[], DataFrame]) -> DataFrame:
        """Return the clean table written by this run if its version is unchanged; otherwise ``rebuild`` it."""
        if self._clean_version == self._warehouse.clean.version():
            return self._warehouse.clean.read()
        clean = rebuild()
        self._clean_version = self._warehouse.clean.version()
        self.save()
        return clean

    def save(self) -> None:
        state = {
            "input_versions": self._input_versions(),
            "clean_version": self._clean_version,
            "outcomes": [asdict(outcome) for outcome in self.outcomes],
        }
        self._file.write_text(json.dumps(state, indent=2))


def run_daily(
    warehouse: Warehouse,
    csv_folder: str,
    run_id: str | None = None,
    settings: Settings = Settings(),
) -> list[StageOutcome]:
    """Run the four stages in order, stopping at the first failure, and return the outcome of each.

    Rerunning the same ``run_id`` skips successful stages and retries a failed or interrupted stage
    at most once. A clean table written by the first attempt is reused.
    """
    run_record = _RunRecord(warehouse, run_id or new_run_id())
    stages = _build_stages(warehouse, csv_folder, settings, run_record)
    for outcome in run_record.outcomes:
        if outcome.status != SUCCESS and outcome.attempts < MAX_ATTEMPTS:
            # Mark the stage as failed up front, because a killed process cannot record its own failure.
            outcome.attempts += 1
            outcome.status, outcome.error, outcome.failed_check = (
                FAILED,
                "did not finish",
                None,
            )
            run_record.save()
            _attempt_stage(stages[outcome.stage], outcome)
            run_record.save()
        if outcome.status != SUCCESS:
            break
    return run_record.outcomes


def run_incremental(
    warehouse: Warehouse,
    deliveries: DataFrame,
    rule: AnomalyRule = DEFAULT_ANOMALY_RULE,
) -> DataFrame:
    """Run the daily job incrementally: validate and merge each delivery, then rescore and republish.

    Returns ``delivery_log``. To resume an interrupted run, pass the same deliveries again.
    """
    return validate_and_merge_deliveries(
        warehouse, deliveries, after_merge=partial(republish, warehouse, rule=rule)
    )


def republish(
    warehouse: Warehouse, days: DateSet, rule: AnomalyRule = DEFAULT_ANOMALY_RULE
) -> None:
    """Refresh the anomaly results and the dashboard after the clean rows for ``days`` have changed."""
    refresh_results(warehouse, warehouse.calendar.read(), days, rule=rule)
    run_export(warehouse)


def _attempt_stage(run_stage: Callable[[], object], outcome: StageOutcome) -> None:
    log.info("Starting %s, attempt %d", outcome.stage, outcome.attempts)
    try:
        run_stage()
    except GateError as error:
        log.error("Stage %s failed: %s", outcome.stage, error)
        outcome.error, outcome.failed_check = str(error), error.check_name
    except Exception as error:
        log.exception("Stage %s failed", outcome.stage)
        outcome.error = str(error)
    else:
        outcome.status, outcome.error = SUCCESS, None
