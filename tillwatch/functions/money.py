"""Exact arithmetic on monetary amounts.

Spark rounds a decimal quotient to the scale of its result type, so rounding that quotient again
can be off by one in the last digit. Exact ratios are computed on integer cents to avoid this.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_LONG_MAX = 2**63 - 1


def total(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def to_cents(amount: Column) -> Column:
    """Convert a decimal with scale 2 to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return cents * F.lit(Decimal("0.01"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return ratio(numerator * 100, denominator)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """Return the exact ratio of two integers, rounded once with ties away from zero (HALF_UP).

    The result is a long for ``places=0`` and a decimal otherwise; it is null if the denominator is 0.
    """
    dividend = F.abs(numerator)
    divisor = F.when(denominator != 0, F.abs(denominator))
    remainder = dividend % divisor
    scale_factor = 2 * 10**places
    half_units = F.when(
        remainder <= _LONG_MAX // scale_factor,
        integer_divide(remainder * scale_factor, divisor),
    ).otherwise(integer_divide(remainder.cast("decimal(26,0)") * scale_factor, divisor))
    fraction = integer_divide(half_units + 1, F.lit(2))
    if places:
        fraction = fraction * F.lit(Decimal(1).scaleb(-places))
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return (integer_divide(dividend, divisor) + fraction) * sign


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the final step of a report."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
