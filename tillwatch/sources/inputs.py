"""A directory of Parquet input tables, each a file or subdirectory named ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to its types, ignoring the case of the source names."""
    normalized_df = df.toDF(*(name.lower() for name in df.columns))
    return normalized_df.select(
        *(normalized_df[field.name].cast(field.dataType) for field in schema)
    )


class InputTables:
    """The input tables under one directory, each opened lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.read.parquet(self.path(table)), schema)

    @cached_property
    def fact(self) -> DataFrame:
        """Raw sales history, including every loaded version."""
        return self.read("fact_daily_sales", schemas.FACT_SCHEMA)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Incremental raw sales delivered since the history was extracted, with their ``delivery_date``."""
        return self.read("fact_sales_increment", schemas.DELIVERIES_SCHEMA)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read("dim_date", schemas.CALENDAR_SCHEMA)

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("dim_store", schemas.STORES_SCHEMA)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("dim_product", schemas.PRODUCTS_SCHEMA)

    @cached_property
    def uploads(self) -> DataFrame:
        """Raw CSV files uploaded by the stores, one row per file."""
        return self.read("sales_csv_files", schemas.UPLOADS_SCHEMA)

    @cached_property
    def load_log(self) -> DataFrame:
        """The audit trail of earlier loads."""
        return self.read("data_load_log", schemas.LOAD_LOG_SCHEMA)

    @cached_property
    def reviews(self) -> DataFrame:
        """Analyst reviews of individual store-days."""
        return self.read("store_day_reviews", schemas.REVIEWS_SCHEMA)
