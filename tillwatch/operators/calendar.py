"""Calendar operations. Calendar data has one row per day, regardless of sales volume."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import fits_broadcast


def filter_to_calendar(
    df: DataFrame, calendar: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Keep the rows whose ``date_col`` is in the calendar. Duplicate calendar dates have no effect."""
    calendar_dates = calendar.select(F.col("date").alias("_listed"))
    # Deduplicate an oversized calendar: one row per date is always small enough to broadcast.
    lookup = (
        calendar_dates if fits_broadcast(calendar_dates) else calendar_dates.distinct()
    )
    return df.join(
        F.broadcast(lookup), F.col(date_col) == F.col("_listed"), "left_semi"
    )


def number_distinct_days(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return the distinct non-null values of ``date_col``, numbered from 1 in ``day_no``."""
    days = df.select(date_col).dropna().distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy(date_col)))


def collect_distinct_dates(df: DataFrame, date_col: str = "date") -> set[date | None]:
    """Collect the distinct dates of a date or timestamp column, including null, for pruning stored tables."""
    return {
        row[0] for row in df.select(F.col(date_col).cast("date")).distinct().collect()
    }
