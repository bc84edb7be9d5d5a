"""Expressions that split CSV lines into fields and parse them into typed values.

Spark's casts are lenient: ``2024`` is a valid date and ``1e3`` a valid decimal. Loads must reject
such values, so each value is validated against its type's regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

# Accepted format for each column type, keyed by Spark type name.
_TYPE_PATTERNS = {
    "date": _DATE,
    "integer": _INTEGER,
    "long": _INTEGER,
    "decimal": _DECIMAL,
    "double": _DECIMAL + r"(?:[eE][+-]?\d+)?",
    "timestamp_ntz": _DATE + r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?",
}

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on long quoted text.
_FIELD = r'((?:"[^"]*+")*+[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, ignoring surrounding spaces. Return null if it is malformed or overflows."""
    if isinstance(data_type, StringType):
        return text
    is_well_formed = text.rlike(rf"\A *{_TYPE_PATTERNS[data_type.typeName()]} *\z")
    return F.when(is_well_formed, F.trim(text).try_cast(data_type))


def parse_error_message(text: Column, field: StructField) -> Column:
    """Build the error message for ``text`` that is invalid for ``field``. Return null if ``text`` is null."""
    return F.concat(
        F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "), text
    )


def parse_or_fail(text: Column, field: StructField, file_name: Column) -> Column:
    """Parse like ``parse_value``, but fail the Spark action on invalid text. Used for all-or-nothing loads."""
    value = F.coalesce(
        parse_value(text, field.dataType),
        raise_file_error(file_name, parse_error_message(text, field)),
    )
    return F.when(text != "", value).alias(field.name)


def raise_file_error(file_name: Column, message: Column) -> Column:
    """Fail the running Spark action with ``message``, prefixed by the file name."""
    return F.raise_error(F.concat(file_name, F.lit(": "), message))
