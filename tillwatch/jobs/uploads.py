"""Load CSV uploads from stores, isolating malformed files so that they do not block the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total
from tillwatch.operators.skew import join_lookup
from tillwatch.schemas import FACT_COLUMNS
from tillwatch.session import materialize
from tillwatch.sources.uploads import (
    get_header_rejections,
    parse_typed_records,
    parse_raw_records,
    with_header_problem,
)
from tillwatch.sources.warehouse import Warehouse

LOADED = "LOADED"
MISSING_COLUMN = "MISSING_COLUMN"
BAD_VALUE = "BAD_VALUE"


def scan_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Return all uploaded records as strings, and list files with incomplete headers in ``unreadable_uploads``."""
    warehouse.table("unreadable_uploads").replace(get_header_rejections(uploads))
    return parse_raw_records(uploads).drop("file_name")


def load_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Load or reject each file in full, and return the outcome per file.

    Rows from valid files overwrite ``uploaded_sales``. Rejected files are quarantined in
    ``refused_uploads`` with their content and a rejection reason.
    """
    records = materialize(parse_typed_records(uploads))
    file_stats = records.groupBy("file_id").agg(
        F.min("problem").alias("misfit"),
        F.count("*").alias("row_count"),
        total("net_sales").alias("revenue"),
        F.max("load_timestamp").alias("newest_load"),
    )
    files = (
        with_header_problem(uploads)
        .select("file_id", "problem")
        .join(file_stats, "file_id", "left")
    )
    all_rows_valid = files.misfit.isNull()
    outcomes = warehouse.table("upload_outcomes").replace(
        files.select(
            "file_id",
            F.when(files.problem.isNotNull(), MISSING_COLUMN)
            .when(all_rows_valid, LOADED)
            .otherwise(BAD_VALUE)
            .alias("status"),
            F.zeroifnull(F.when(all_rows_valid, files.row_count)).alias("row_count"),
            F.zeroifnull(F.when(all_rows_valid, files.revenue)).alias("revenue"),
            F.when(all_rows_valid, files.newest_load).alias("newest_load"),
            F.coalesce("problem", "misfit").alias("problem"),
        )
    )
    rejected_files = outcomes.filter(outcomes.status != LOADED).select(
        "file_id", "status", "problem"
    )
    accepted_rows = join_lookup(
        records,
        rejected_files.select("file_id"),
        ["file_id"],
        "left_anti",
        spread_by=FACT_COLUMNS,
    )
    warehouse.table("uploaded_sales").replace(accepted_rows.select(*FACT_COLUMNS))
    warehouse.table("refused_uploads").replace(uploads.join(rejected_files, "file_id"))
    return outcomes.drop("problem")
