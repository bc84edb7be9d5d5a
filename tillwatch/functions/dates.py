"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The daily job starts at 06:00 UTC.
RUN_HOUR = 6

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def date_literal(value: date) -> Column:
    """Return a date literal for any year. ``lit`` rejects years before 1000, which typos can produce."""
    return F.expr(f"DATE '{value.isoformat()}'")


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month. Cheaper to group by than ``month_label``."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def is_in_dates(date_col: Column, dates: set[date | None]) -> Column:
    """Return whether ``date_col`` is in ``dates``, where ``None`` matches a null date. Never returns null."""
    is_match = date_col.isNotNull() & date_col.isin(
        [date_literal(value) for value in sorted(dates - {None})]
    )
    return is_match | date_col.isNull() if None in dates else is_match


def seconds_since_midnight(date_col: Column, timestamp: Column) -> Column:
    """Return the whole seconds from the start of ``date_col`` to ``timestamp``, rounded down."""
    timestamp_date = timestamp.cast("date")
    seconds_of_day = (timestamp - timestamp_date.cast("timestamp_ntz")).cast("long")
    return (
        F.datediff(timestamp_date, date_col).cast("long") * SECONDS_PER_DAY
        + seconds_of_day
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def first_run_date(loaded_at: Column) -> Column:
    """Return the date of the first daily run that starts at or after ``loaded_at``."""
    load_date = loaded_at.cast("date")
    run_start = load_date.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(RUN_HOUR)
    )
    return F.when(loaded_at <= run_start, load_date).otherwise(F.date_add(load_date, 1))
