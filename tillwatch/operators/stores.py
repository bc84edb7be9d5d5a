"""Monthly comparisons between stores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, month_start
from tillwatch.functions.money import percent, ratio, total
from tillwatch.operators.skew import with_running_sums


def _previous_month_value(column_name: str) -> Column:
    """Return the store's value for the previous calendar month, or null if it has no row for that month."""
    window = Window.partitionBy("store_id").orderBy("month")
    return F.when(
        F.lag("month").over(window) == F.add_months("month", -1),
        F.lag(column_name).over(window),
    )


def compute_same_store_growth(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute month-on-month growth per region, for stores that were open throughout and had sales in both months."""
    monthly_sales = (
        clean.dropna(subset=["date", "store_id", "net_sales"])
        .groupBy("store_id", month_start("date").alias("month"))
        .agg(F.sum("net_sales").alias("sales"))
        .withColumn("previous_sales", _previous_month_value("sales"))
    )
    open_dates = stores.groupBy("store_id", "region").agg(
        F.min("store_open_date").alias("opened")
    )
    region_sales = (
        monthly_sales.join(open_dates, "store_id")
        .filter(
            monthly_sales.previous_sales.isNotNull()
            & (open_dates.opened < F.add_months("month", -1))
        )
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("stores"),
            F.sum("sales").alias("sales"),
            F.sum("previous_sales").alias("previous_sales"),
        )
    )
    growth_pct = percent(
        region_sales.sales - region_sales.previous_sales, region_sales.previous_sales
    )
    return region_sales.withColumns(
        {"month": month_label("month"), "growth_pct": growth_pct}
    )


def compute_monthly_store_metrics(clean: DataFrame) -> DataFrame:
    """Compute revenue, transactions, trading days and sales per transaction for each store and ``month``."""
    is_complete = clean.net_sales.isNotNull() & clean.transaction_count.isNotNull()
    avg_spend = ratio(
        F.sum(F.when(is_complete, clean.net_sales)),
        F.sum(F.when(is_complete, clean.transaction_count)),
    )
    # Count distinct dates with a day-of-month bitmask to avoid a second shuffle.
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    return (
        clean.dropna(subset=["date", "store_id"])
        .groupBy("store_id", month_start("date").alias("month"))
        .agg(
            total("net_sales").alias("sales"),
            total("transaction_count").alias("transactions"),
            F.bit_count(F.bit_or(day_bit)).cast("long").alias("trading_days"),
            avg_spend.alias("sales_per_transaction"),
        )
    )


def rank_stores_by_month(monthly_metrics: DataFrame) -> DataFrame:
    """Rank stores by revenue within each month and add the rank gain since the previous month.

    Takes the output of ``compute_monthly_store_metrics``. Ties share a rank.
    """
    running_counts = with_running_sums(
        monthly_metrics, ["month"], [F.desc("sales")], stores=F.lit(1)
    )
    return (
        running_counts.select(
            *monthly_metrics.columns,
            (running_counts.stores_before + 1).alias("sales_rank")
        )
        .withColumn(
            "rank_gain", _previous_month_value("sales_rank") - F.col("sales_rank")
        )
        .withColumn("month", month_label("month"))
    )
