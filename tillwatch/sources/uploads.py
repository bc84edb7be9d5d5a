"""Parse store uploads: CSV files with varying column orders, stored as one row per file.

Spark's CSV reader applies one header to every file, so uploads are parsed with string
functions instead. Uploads are assumed to contain no multiline fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tillwatch.functions.parsing import (
    unquote_field,
    parse_error_message,
    parse_or_fail,
    parse_value,
    raise_file_error,
    split_fields,
)
from tillwatch.schemas import FACT_SCHEMA, FACT_COLUMNS, MEASURES, SALE_KEY

# Lines are distributed across tasks in blocks of this size, so that a large file is parsed in parallel.
BLOCK_LINES = 2000


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into a DataFrame with the uploads table's schema."""
    files = spark.read.format("binaryFile").load(path)
    since_epoch = F.make_dt_interval(
        mins=F.floor(F.unix_seconds(files.modificationTime) / 60).cast("int"),
        secs=F.unix_seconds(files.modificationTime) % 60,
    )
    return files.select(
        F.xxhash64(files.path).alias("file_id"),
        F.substring_index(files.path, "/", -1).alias("file_name"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("received_at"),
        files.content.cast("string").alias("content"),
    )


def _parse_header_names() -> Column:
    first_line = F.regexp_extract("content", r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)
    return F.transform(split_fields(first_line), unquote_field)


def with_header_problem(uploads: DataFrame) -> DataFrame:
    """Add a ``problem`` column listing the fact columns missing from each file's header, or null if none."""
    missing_columns = F.array_join(
        F.array_except(F.lit(list(FACT_COLUMNS)), _parse_header_names()), ", "
    )
    checked = uploads.withColumn("problem", missing_columns)
    return checked.withColumn(
        "problem",
        F.when(checked.problem != "", F.concat(F.lit("missing column "), "problem")),
    )


def get_header_rejections(uploads: DataFrame) -> DataFrame:
    """Return the files rejected because their header is missing or incomplete."""
    return (
        with_header_problem(uploads)
        .filter(F.col("problem").isNotNull())
        .drop("content")
    )


def parse_raw_records(uploads: DataFrame) -> DataFrame:
    """Parse the files with a complete header into one row per data line.

    The seven fact columns are returned as raw strings. They are matched by exact header name, using the
    last occurrence of a duplicate name. Empty lines are skipped; empty and missing fields are null.
    """
    files = uploads.select(
        "file_id",
        "file_name",
        _parse_header_names().alias("header"),
        F.array_remove(F.split("content", r"\r?\n"), "").alias("lines"),
    ).filter(F.size(F.array_except(F.lit(list(FACT_COLUMNS)), "header")) == 0)

    positions = F.struct(
        *(
            (F.size("header") - F.array_position(F.reverse("header"), name))
            .cast("int")
            .alias(name)
            for name in FACT_COLUMNS
        )
    )
    block_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(BLOCK_LINES)
    )
    blocks = F.transform(
        block_starts, lambda start: F.slice("lines", start, BLOCK_LINES)
    )
    lines = (
        files.withColumn("positions", positions)
        .select(
            "file_id",
            "file_name",
            "positions",
            F.posexplode(blocks).alias("block_no", "block"),
        )
        .repartition("file_id", "block_no")
        .withColumn("line", F.explode("block"))
        .withColumn("fields", split_fields(F.col("line")))
    )
    raw_columns = [
        unquote_field(F.get("fields", lines.positions[name])).alias(name)
        for name in FACT_COLUMNS
    ]
    return lines.select("file_id", "file_name", *raw_columns)


def _with_parsed_columns(
    records: DataFrame, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Parse the given columns, setting invalid values to null and keeping each raw string as ``<name>_text``."""
    return records.withColumns(
        {f"{name}_text": records[name] for name in column_types}
    ).withColumns(
        {
            name: parse_value(records[name], data_type)
            for name, data_type in column_types.items()
        }
    )


def parse_typed_records(uploads: DataFrame) -> DataFrame:
    """Parse data lines to the fact schema, recording each row's first parse error in ``problem``."""
    typed = _with_parsed_columns(
        parse_raw_records(uploads),
        {field.name: field.dataType for field in FACT_SCHEMA},
    )
    parse_errors = [
        F.when(
            F.isnull(field.name),
            parse_error_message(typed[f"{field.name}_text"], field),
        )
        for field in FACT_SCHEMA
    ]
    return typed.select(
        "file_id", *FACT_COLUMNS, F.coalesce(*parse_errors).alias("problem")
    )


def parse_uploads_strict(uploads: DataFrame) -> DataFrame:
    """Parse all uploads into fact rows. Evaluating the result fails if any file is malformed."""
    file_name = F.col("file_name")
    header_errors = get_header_rejections(uploads).select(
        raise_file_error(file_name, F.col("problem")).cast("date").alias("date")
    )
    parsed = parse_raw_records(uploads).select(
        *(parse_or_fail(F.col(field.name), field, file_name) for field in FACT_SCHEMA)
    )
    return parsed.unionByName(header_errors, allowMissingColumns=True)


def coerce_measures(uploads: DataFrame) -> DataFrame:
    """Parse data lines, coercing measures to double. Invalid values become null and are counted in ``bad_values``."""
    coerced = _with_parsed_columns(
        parse_raw_records(uploads), dict.fromkeys(MEASURES, DoubleType())
    )
    invalid_flags = [
        (F.isnull(name) & F.isnotnull(f"{name}_text")).cast("int") for name in MEASURES
    ]
    return coerced.select(
        "file_id", *SALE_KEY, *MEASURES, sum(invalid_flags).alias("bad_values")
    )
