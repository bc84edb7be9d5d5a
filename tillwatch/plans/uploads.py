"""Queries on the CSV files that the stores upload."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import cast_decimals_to_double
from tillwatch.jobs.uploads import load_uploads, scan_uploads
from tillwatch.operators.upload_checks import (
    compare_with_extract,
    find_duplicate_uploads,
)
from tillwatch.session import materialize
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.uploads import coerce_measures, parse_typed_records
from tillwatch.sources.warehouse import Warehouse


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded record as strings under the fact table's column names, regardless of file layout."""
    return scan_uploads(Warehouse.scratch(spark), InputTables(spark, data_dir).uploads)


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each uploaded file atomically into the typed fact table and return its load status."""
    return cast_decimals_to_double(
        load_uploads(Warehouse.scratch(spark), InputTables(spark, data_dir).uploads)
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce uploaded units and sales to numbers, so that invalid values reach the quality gate as nulls."""
    return coerce_measures(InputTables(spark, data_dir).uploads)


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that duplicate an earlier file's content and would be double-counted if loaded."""
    return find_duplicate_uploads(InputTables(spark, data_dir).uploads)


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's well-formed uploaded records against the central extract."""
    inputs = InputTables(spark, data_dir)
    # Materialize to block predicate pushdown, which would re-parse each line for every field the filter tests.
    records_df = materialize(parse_typed_records(inputs.uploads))
    return cast_decimals_to_double(
        compare_with_extract(
            records_df.filter(records_df.problem.isNull()), inputs.fact
        )
    )
