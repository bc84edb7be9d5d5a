"""Enrich sales with store and product attributes. Both dimensions grow with the chain and may have duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import join_lookup
from tillwatch.schemas import SALE_KEY


def join_dimension(
    sales: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on one sale key column, using the others to salt skewed stores or products."""
    salt_columns = [
        name for name in (*SALE_KEY, "month") if name != key and name in sales.columns
    ]
    return join_lookup(sales, dimension, [key], how, spread_by=salt_columns)


def count_dimension_rows(dimension: DataFrame, key: str, attribute: str) -> DataFrame:
    """Count the dimension rows per id and attribute value, as ``<attribute>_listings``.

    Weighting sums by this count is equivalent to joining every dimension row, without the join fan-out.
    """
    return dimension.groupBy(key, attribute).agg(
        F.count("*").alias(f"{attribute}_listings")
    )


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return the highest positive ``price`` for each product."""
    return (
        products.filter(products.price > 0)
        .groupBy("product_id")
        .agg(F.max("price").alias("price"))
    )
