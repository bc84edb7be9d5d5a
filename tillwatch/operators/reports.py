"""Revenue breakdowns of the clean fact table.

Dimensions are inner-joined as is: unmatched ids are dropped and duplicate keys are counted once per match.
``operators.integrity`` measures both effects. Single-dimension reports pre-aggregate by join key, so a
skewed store or product is reduced to one row before the join. Other reports use ``join_dimension``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, month_start
from tillwatch.functions.money import percent, total
from tillwatch.operators.dimensions import count_dimension_rows, join_dimension
from tillwatch.schemas import MEASURES, SALE_KEY
from tillwatch.session import materialize


def _sum_measures(clean: DataFrame, *group_cols: Column | str) -> DataFrame:
    return clean.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURES if name in clean.columns)
    )


def _with_attribute(
    sales: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Add a dimension attribute to group by, multiplying the measures by the number of matching dimension rows."""
    joined = join_dimension(
        sales, count_dimension_rows(dimension, join_key, attribute), join_key
    )
    match_count = joined[f"{attribute}_listings"]
    return joined.withColumns(
        {name: joined[name] * match_count for name in MEASURES if name in sales.columns}
    )


def _sales_and_units() -> list[Column]:
    return [total("net_sales").alias("sales"), total("units_sold").alias("units")]


def sales_desc_order(*tiebreak_cols: str) -> list[Column]:
    """Return sort expressions for ``sales`` descending, then ``tiebreak_cols`` ascending with nulls last."""
    return [F.desc("sales"), *(F.asc_nulls_last(name) for name in tiebreak_cols)]


def sales_by_store(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue and units per store, highest revenue first."""
    group_cols = ("store_id", "name", "region", "city")
    joined = _sum_measures(clean, "store_id").join(
        stores.withColumnRenamed("store_name", "name"), "store_id"
    )
    return (
        joined.groupBy(*group_cols)
        .agg(*_sales_and_units())
        .orderBy(*sales_desc_order(*group_cols))
    )


def sales_by_category(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and units per category (``cat``), highest revenue first."""
    joined = _sum_measures(clean, "product_id").join(products, "product_id")
    return (
        joined.groupBy(F.col("category").alias("cat"))
        .agg(*_sales_and_units())
        .orderBy(*sales_desc_order("cat"))
    )


def sales_by_region(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue per region, highest first."""
    joined = _sum_measures(clean, "store_id").join(stores, "store_id")
    return (
        joined.groupBy("region")
        .agg(total("net_sales").alias("sales"))
        .orderBy(*sales_desc_order("region"))
    )


def sales_by_region_and_day(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue and units per region and ``sale_date``."""
    joined = _with_attribute(clean, stores, "store_id", "region")
    return joined.groupBy("region", F.col("date").alias("sale_date")).agg(
        *_sales_and_units()
    )


def sales_by_region_category_and_day(
    clean: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``daily_sales`` per region, category and ``sale_date``, excluding rows with null revenue."""
    with_region = _with_attribute(
        clean.filter(clean.net_sales.isNotNull()), stores, "store_id", "region"
    )
    return (
        _with_attribute(with_region, products, "product_id", "category")
        .groupBy("region", "category", F.col("date").alias("sale_date"))
        .agg(F.sum("net_sales").alias("daily_sales"))
    )


def sales_by_month(clean: DataFrame) -> DataFrame:
    """Return revenue per month of the sale date, oldest first, without joining any dimension."""
    monthly_sales = clean.groupBy(month_start("date").alias("month")).agg(
        total("net_sales").alias("sales")
    )
    return monthly_sales.withColumn("month", month_label("month")).orderBy(
        F.asc_nulls_last("month")
    )


def compute_totals_per_key(clean: DataFrame) -> dict[str, DataFrame]:
    """Compute measure totals and ``row_count`` per date, per store and per product in a single pass.

    Each result can replace the clean fact table in a report that groups by that column alone.
    """
    return unstack_totals(materialize(compute_stacked_totals(clean)))


def compute_stacked_totals(clean: DataFrame) -> DataFrame:
    """Return the ``compute_totals_per_key`` aggregates as one table, where ``kept`` names each row's grouping column."""
    sums = [F.sum(name).alias(name) for name in MEASURES if name in clean.columns]
    group_col_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in SALE_KEY)
    )
    return clean.groupingSets([[name] for name in SALE_KEY], *SALE_KEY).agg(
        group_col_name.alias("kept"), F.count("*").alias("row_count"), *sums
    )


def update_totals(
    totals: DataFrame, added: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Incrementally update the output of ``compute_stacked_totals`` after a merge.

    A sum becomes 0 when its last contributing value is superseded.
    """
    metric_cols = ["row_count", *MEASURES]
    retractions = compute_stacked_totals(superseded).withColumns(
        {name: -F.col(name) for name in metric_cols}
    )
    combined = totals.unionByName(compute_stacked_totals(added)).unionByName(
        retractions
    )
    sums = [
        F.sum(name).cast(totals.schema[name].dataType).alias(name)
        for name in metric_cols
    ]
    return combined.groupBy(*SALE_KEY, "kept").agg(*sums)


def unstack_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``compute_stacked_totals`` into three DataFrames, keyed by grouping column."""
    return {
        name: totals.filter(totals.kept == name).drop("kept", *(set(SALE_KEY) - {name}))
        for name in SALE_KEY
    }


def find_top_contributors(
    clean: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = 1
) -> DataFrame:
    """Return the ``top_n`` categories and regions, each with its share of total clean revenue."""
    totals = compute_totals_per_key(clean)
    total_revenue = totals["date"].agg(total("net_sales")).scalar()

    def find_top_groups(attribute: str, key: str, dimension: DataFrame) -> DataFrame:
        grouped = (
            totals[key].join(dimension, key).groupBy(F.col(attribute).alias("name"))
        )
        top_groups = (
            grouped.agg(total("net_sales").alias("sales"))
            .orderBy(*sales_desc_order("name"))
            .limit(top_n)
        )
        return top_groups.select(F.lit(attribute).alias("dimension"), "name", "sales")

    contributors = find_top_groups("category", "product_id", products).unionByName(
        find_top_groups("region", "store_id", stores)
    )
    return contributors.withColumn(
        "share_pct", percent(contributors.sales, total_revenue)
    )


def enrich(
    clean: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize clean sales with a star join to the calendar, store and product dimensions."""
    enriched = join_dimension(
        clean,
        calendar.select("date", month_label("date").alias("month"), "weekday"),
        "date",
    )
    enriched = join_dimension(
        enriched, products.select("product_id", "category", "price"), "product_id"
    )
    enriched = join_dimension(
        enriched, stores.select("store_id", "store_name", "region", "city"), "store_id"
    )
    return enriched.select(
        *SALE_KEY,
        *MEASURES,
        "month",
        "weekday",
        "store_name",
        "region",
        "city",
        "category",
        "price",
    )


def sales_by_series_and_month(clean: DataFrame) -> DataFrame:
    """Sum the measures per store, product and ``month`` (the first day of the month)."""
    return _sum_measures(
        clean, "store_id", "product_id", month_start("date").alias("month")
    )


def cube(monthly_sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, units and distinct store count for every subset of month, region and category.

    ``monthly_sales`` is the output of ``sales_by_series_and_month``. It is pre-aggregated by store, month
    and category before the cube expands each row into eight grouping sets. ``rolled_up`` distinguishes
    subtotals from nulls in the data.
    """
    with_category = _with_attribute(monthly_sales, products, "product_id", "category")
    return (
        _with_attribute(
            _sum_measures(with_category, "store_id", "month", "category"),
            stores,
            "store_id",
            "region",
        )
        .cube("month", "region", "category")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *_sales_and_units(),
            F.count_distinct("store_id").alias("stores"),
        )
        .select(
            "rolled_up",
            month_label("month").alias("month"),
            "region",
            "category",
            "sales",
            "units",
            "stores",
        )
    )
