"""Schema definitions for every table that the loads read or write."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(
    required: Collection[str] = (), **column_types: DataType
) -> StructType:
    """Build a schema from column types; the `required` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in column_types.items()
        ]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, in schema order."""
    return {field.name: field.dataType for field in schema}


def derive_schema(
    schema: StructType, required: Collection[str] = (), **column_types: DataType
) -> StructType:
    """Derive a schema by retyping or appending columns and marking additional columns as non-nullable."""
    already_required = [field.name for field in schema if not field.nullable]
    return build_schema(
        [*already_required, *required], **(get_column_types(schema) | column_types)
    )


PRODUCT_TEXT_COLUMNS = ("product_category", "product_type", "product_detail")
SALES_FIELDS = (
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "unit_price",
    *PRODUCT_TEXT_COLUMNS,
)
# Tables are unordered, so the "first" and "last" sale are always defined by this sort order.
SALE_ORDER = ("transaction_date", "transaction_time", "transaction_id")

_PRODUCT_TEXT_TYPES = dict.fromkeys(PRODUCT_TEXT_COLUMNS, TEXT)

RAW_SALES = build_schema(**dict.fromkeys(SALES_FIELDS, TEXT))
RAW_EXPORT = build_schema(
    row_seq=LONG, received_at=TIMESTAMP_NTZ, **get_column_types(RAW_SALES)
)
ARCHIVED_SALES = derive_schema(RAW_SALES, transaction_date=DATE)

# Cleaned rows store the time as HH:mm:ss; the operational table stores seconds since midnight.
CLEAN_SALES = derive_schema(
    RAW_SALES, transaction_date=DATE, transaction_qty=INT, unit_price=MONEY
)
PROCESSED_SALES = derive_schema(
    CLEAN_SALES, ["transaction_id"], store_id=LONG, product_id=LONG
)
OPERATIONAL_SALES = derive_schema(CLEAN_SALES, ["transaction_id"], transaction_time=INT)

# Uploaded dates and times remain strings until they have been validated.
UPLOADED_SALES = derive_schema(
    RAW_SALES, transaction_qty=INT, store_id=LONG, product_id=LONG, unit_price=MONEY
)
REQUIRED_UPLOAD_COLUMNS = tuple(
    name for name in SALES_FIELDS if name not in PRODUCT_TEXT_COLUMNS
)

DIM_DATE = build_schema(
    ["date_id", "transaction_date"],
    date_id=LONG,
    transaction_date=DATE,
    day=INT,
    month=INT,
    year=INT,
    weekday=TEXT,
)
DIM_TIME = build_schema(
    ["time_id", "transaction_time"],
    time_id=LONG,
    transaction_time=TEXT,
    hour=INT,
    minute=INT,
    second=INT,
)
DIM_STORE = build_schema(["store_id"], store_id=LONG, store_location=TEXT)
DIM_PRODUCT = build_schema(
    ["product_id"], product_id=LONG, unit_price=MONEY, **_PRODUCT_TEXT_TYPES
)
FACT_SALES = build_schema(
    [
        "transaction_id",
        "date_id",
        "time_id",
        "store_id",
        "product_id",
        "transaction_qty",
    ],
    transaction_id=TEXT,
    date_id=LONG,
    time_id=LONG,
    store_id=LONG,
    product_id=LONG,
    transaction_qty=INT,
    total_amount=MONEY,
)

# The five tables of the snapshot star schema, in the order in which they are overwritten.
SNAPSHOT_STAR = {
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_store": derive_schema(DIM_STORE, ["store_location"]),
    "dim_product": derive_schema(DIM_PRODUCT, ["unit_price"]),
    "fact_sales": derive_schema(FACT_SALES, transaction_qty=DoubleType()),
}

SMART_DIM_DATE = build_schema(
    ["date_key"],
    date_key=INT,
    full_date=DATE,
    day_of_week=TEXT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
)
SMART_DIM_TIME = build_schema(
    ["time_key"], time_key=INT, full_time=TEXT, hour=INT, minute=INT
)
SMART_DIM_STORE = build_schema(
    ["store_key"], store_id=TEXT, store_location=TEXT, store_key=LONG
)
SMART_DIM_PRODUCT = build_schema(
    ["product_key"],
    product_id=TEXT,
    **_PRODUCT_TEXT_TYPES,
    unit_price=MONEY,
    product_key=LONG,
)
SMART_FACT_SALES = build_schema(
    [
        "transaction_id",
        "date_key",
        "time_key",
        "store_key",
        "product_key",
        "transaction_qty",
    ],
    transaction_id=TEXT,
    date_key=INT,
    time_key=INT,
    store_key=LONG,
    product_key=LONG,
    transaction_qty=INT,
    total_amount=MONEY,
)

SALES_METRIC_TYPES = {"line_count": LONG, "units": LONG, "revenue": MONEY_TOTAL}
