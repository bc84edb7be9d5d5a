"""Duplicate detection and reconciliation for store uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import is_in_dates
from tillwatch.functions.money import total
from tillwatch.operators.skew import join_lookup
from tillwatch.schemas import SALE_KEY

MAX_BROADCAST_STORE_DAYS = 2_000_000


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads with duplicate content, regardless of file name, each with the first file that had that content."""
    hashed_files = uploads.select(
        "file_id", "file_name", "received_at", F.sha2("content", 256).alias("digest")
    )
    originals = (
        hashed_files.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("received_at", "file_id")).alias("original"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        join_lookup(hashed_files, originals, ["digest"], spread_by=["file_id"])
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            "file_name",
            "received_at",
            F.col("original.file_id").alias("first_file_id"),
            F.col("original.received_at").alias("first_received_at"),
        )
    )


def compare_with_extract(uploaded: DataFrame, extract: DataFrame) -> DataFrame:
    """Count each store's uploaded sales that match, differ from or are missing from the central extract.

    Both inputs are raw. The latest version on each side is compared on ``net_sales``. Before the shuffle,
    the extract is filtered to the uploaded dates, and to the uploaded store-days if few enough to broadcast.
    """
    stores_per_day = dict(
        uploaded.groupBy("date").agg(F.count_distinct("store_id")).collect()
    )
    extract = extract.filter(is_in_dates(extract.date, set(stores_per_day)))
    if sum(stores_per_day.values()) <= MAX_BROADCAST_STORE_DAYS:
        store_days = uploaded.select("date", "store_id").distinct()
        extract = extract.join(F.broadcast(store_days), store_days.columns, "left_semi")

    def select_versions(sales: DataFrame, alias: str) -> DataFrame:
        version = F.struct("load_timestamp", "net_sales")
        return sales.dropna(subset=list(SALE_KEY)).select(
            *SALE_KEY, version.alias(alias)
        )

    combined = select_versions(uploaded, "own").unionByName(
        select_versions(extract, "central"), allowMissingColumns=True
    )
    upload_version = F.col("own")
    extract_version = F.col("central")
    amounts_match = upload_version.net_sales.eqNullSafe(extract_version.net_sales)
    return (
        combined.groupBy(*SALE_KEY)
        .agg(
            F.max(upload_version).alias("own"), F.max(extract_version).alias("central")
        )
        .filter(upload_version.isNotNull())
        .groupBy("store_id")
        .agg(
            F.count_if(extract_version.isNotNull() & amounts_match).alias("confirmed"),
            F.count_if(extract_version.isNotNull() & ~amounts_match).alias(
                "contradicted"
            ),
            F.count_if(extract_version.isNull()).alias("not_in_extract"),
            total(upload_version.net_sales).alias("uploaded_revenue"),
            total(extract_version.net_sales).alias("extract_revenue"),
        )
    )
