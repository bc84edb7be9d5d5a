"""Ingest stage: reload the star schema from CSV, writing an audit row for every load."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import LOAD_LOG_SCHEMA, STAR_SCHEMA
from tillwatch.session import create_literal_df, utc_now
from tillwatch.sources.csv_extracts import read_extract
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Audit log values. Failures are logged with a placeholder table name and a truncated error message.
SUCCESS = "SUCCESS"
FAILED_PREFIX = "FAILED: "
FAILED_TABLE = "UNKNOWN"
MAX_ERROR_LENGTH = 200

# Lazy reader for one table. Opening a source can fail, so it is deferred until that table is loaded.
Source = Callable[[], DataFrame]


class LoadError(RuntimeError):
    """Raised when a table fails to load. Its existing rows are kept and the remaining tables are skipped."""


def csv_sources(
    spark: SparkSession, folder: str, *, multiline: bool | None = None
) -> dict[str, Source]:
    """Return lazy readers for the four ``<table>.csv`` extracts under ``folder``, in load order."""
    return {
        name: partial(
            read_extract, spark, f"{folder}/{name}.csv", schema, multiline=multiline
        )
        for name, schema in STAR_SCHEMA.items()
    }


def reload_tables(warehouse: Warehouse, sources: Mapping[str, Source]) -> None:
    """Overwrite each table in order, raising a ``LoadError`` on the first failure."""
    for name, read_source in sources.items():
        observation = Observation()
        try:
            warehouse.table(name).replace(
                read_source().observe(observation, F.count("*").alias("rows"))
            )
        except Exception as error:
            _append_load_log(
                warehouse,
                FAILED_TABLE,
                0,
                FAILED_PREFIX + str(error)[:MAX_ERROR_LENGTH],
            )
            raise LoadError(
                f"{name} was not loaded: {str(error)[:MAX_ERROR_LENGTH]}"
            ) from error
        _append_load_log(warehouse, name, observation.get["rows"], SUCCESS)


def _append_load_log(
    warehouse: Warehouse, table_name: str, row_count: int, status: str
) -> None:
    log.info("Load of %s, %d rows: %s", table_name, row_count, status)
    warehouse.load_log.append(
        create_literal_df(
            warehouse.spark,
            [(table_name, utc_now(), row_count, status)],
            LOAD_LOG_SCHEMA,
        )
    )
