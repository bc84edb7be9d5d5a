"""Table names and declared schemas. No table has a key or a NOT NULL constraint."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The grain of a sale is one product, store and day. The raw fact table may hold many versions per key.
SALE_KEY = ("date", "store_id", "product_id")

# The sales of one product in one store form a time series with at most one clean row per day.
SERIES_KEY = ("store_id", "product_id")

# Versions of a sale are ordered by these columns, with nulls lowest; the highest is the current version.
VERSION_ORDER = ("load_timestamp", "net_sales", "units_sold", "transaction_count")

# Measures must be non-negative, and required columns must be non-null.
MEASURES = ("units_sold", "net_sales")
REQUIRED_COLUMNS = SALE_KEY + MEASURES


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACT_SCHEMA = _schema(
    date=DateType(),
    store_id=LongType(),
    product_id=LongType(),
    units_sold=IntegerType(),
    net_sales=DecimalType(12, 2),
    transaction_count=IntegerType(),
    load_timestamp=TimestampNTZType(),
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)

DELIVERIES_SCHEMA = StructType([*FACT_SCHEMA, StructField("delivery_date", DateType())])

CALENDAR_SCHEMA = _schema(
    date=DateType(),
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
    weekday=StringType(),
)

STORES_SCHEMA = _schema(
    store_id=LongType(),
    store_name=StringType(),
    region=StringType(),
    city=StringType(),
    store_open_date=DateType(),
)

PRODUCTS_SCHEMA = _schema(
    product_id=LongType(),
    product_name=StringType(),
    category=StringType(),
    price=DecimalType(10, 2),
)

UPLOADS_SCHEMA = _schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    content=StringType(),
)

LOAD_LOG_SCHEMA = _schema(
    table_name=StringType(),
    load_timestamp=TimestampNTZType(),
    row_count=LongType(),
    load_status=StringType(),
)

REVIEWS_SCHEMA = _schema(
    review_id=LongType(),
    store_id=LongType(),
    date=DateType(),
    cause=StringType(),
    reviewed_at=TimestampNTZType(),
)

# The four tables of a full reload, in load order.
STAR_SCHEMA = {
    "dim_date": CALENDAR_SCHEMA,
    "dim_store": STORES_SCHEMA,
    "dim_product": PRODUCTS_SCHEMA,
    "fact_daily_sales": FACT_SCHEMA,
}
