"""Full CSV extracts. Each table is one UTF-8 file or a directory of part files with the same header."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwatch.functions.parsing import parse_or_fail
from tillwatch.operators.skew import fits_broadcast

# Quotes inside a field are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so keep the part files small.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


class HeaderError(ValueError):
    """Raised when a CSV header cannot be mapped to the declared schema."""


def read_extract(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool | None = None
) -> DataFrame:
    """Read an extract into ``schema``, matching columns by exact header name.

    Extra columns are ignored and empty fields are null. A missing column raises immediately. A value
    that does not fit its type, or a part file with a different header, fails the action that reads
    the rows. Records end at an unquoted LF or CRLF, and the two may be mixed; a trailing CR in a
    record's last value is treated as part of the line ending.

    Multiline CSV files are not splittable, so by default only tables with string columns are read
    as ``multiline``, and large ones only if a field spans lines. The fact table has no string
    columns and is always read in parallel.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    if multiline is None:
        multiline = any(
            isinstance(field.dataType, StringType) for field in schema
        ) and _may_have_multiline_records(lines_df)
    (first_line,) = lines_df.filter(~lines_df.value.isin("", "\r")).first() or ("",)
    header = next(csv.reader([first_line]), [])
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise HeaderError(f"missing column {', '.join(missing_columns)} in {path}")

    names = _disambiguate_header(header, schema)
    if names != header and len(lines_df.inputFiles()) > 1:
        raise HeaderError(f"blank or repeated column names in the parts of {path}")
    # Spark's line ending detection relies on the first line and rewrites line breaks inside quoted
    # fields. To avoid this, split multiline records on LF and strip the preceding CR afterwards.
    has_unquoted_cr = (
        multiline and first_line.endswith("\r") and not first_line.endswith('"\r')
    )
    raw_names = [*names[:-1], names[-1] + "\r"] if has_unquoted_cr else names
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
        .schema(StructType([StructField(name, StringType()) for name in raw_names]))
        .csv(
            path,
            header=True,
            enforceSchema=names != header,
            multiLine=multiline,
            lineSep="\n" if multiline else None,
        )
    )
    file_name = raw_df.metadataColumn("_metadata").file_name
    fields = [raw_df[f"`{name.replace('`', '``')}`"] for name in raw_names]
    if multiline:
        is_blank_line = fields[0].eqNullSafe("\r") & _all_null(fields[1:])
        raw_df, fields = raw_df.filter(~is_blank_line), _strip_trailing_cr(
            fields, first_line.endswith("\r")
        )
    return raw_df.select(
        *(
            parse_or_fail(fields[names.index(field.name)], field, file_name)
            for field in schema
        )
    )


def _may_have_multiline_records(lines_df: DataFrame) -> bool:
    """Check for lines with an unclosed quote or embedded CR. Small extracts return True to skip the extra scan."""
    needs_multiline = (
        F.regexp_count("value", F.lit('"')) % 2 == 1
    ) | lines_df.value.rlike(r"(?s)\r.")
    return fits_broadcast(lines_df) or not lines_df.filter(needs_multiline).isEmpty()


def _all_null(fields: list[Column]) -> Column:
    return F.coalesce(*fields, F.lit(None)).isNull()


def _strip_trailing_cr(
    fields: list[Column], include_short_records: bool
) -> list[Column]:
    """Strip one trailing CR from the last column or, optionally, from the last field present in a short record."""

    def strip_field(index: int) -> Column:
        field = fields[index]
        has_trailing_cr = field.endswith("\r") & _all_null(fields[index + 1 :])
        return F.when(
            has_trailing_cr, F.nullif(F.left(field, F.length(field) - 1), F.lit(""))
        ).otherwise(field)

    start = 0 if include_short_records else len(fields) - 1
    return [*fields[:start], *map(strip_field, range(start, len(fields)))]


def _disambiguate_header(header: list[str], schema: StructType) -> list[str]:
    """Rename blank and duplicate names that Spark cannot resolve. Schema columns use their last occurrence."""
    schema_positions = {
        name: position for position, name in enumerate(header) if name in schema.names
    }.values()
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if position in schema_positions
            or (name and lowercase_names.count(name.lower()) == 1)
            else f"_unused_{position}"
        )
        for position, name in enumerate(header)
    ]


def write_extract(df: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write ``df`` to a new directory as plain or gzipped CSV that round-trips exactly through ``read_extract``."""
    has_string_columns = any(
        isinstance(field.dataType, StringType) for field in df.schema
    )
    compression_options = _GZIP_WRITE_OPTIONS if compressed else {}
    df.write.options(
        **_CSV_OPTIONS,
        **compression_options,
        header=True,
        quoteAll=has_string_columns,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)
