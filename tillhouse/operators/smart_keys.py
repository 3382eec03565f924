"""Star schema with smart keys: readable integer date and time keys, such as 20250101 and 70611."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from tillhouse import schemas
from tillhouse.functions.dates import month_quarter, smart_date_key, weekday_name
from tillhouse.functions.times import smart_time_key, time_parts
from tillhouse.operators.columns import conform_columns
from tillhouse.operators.dimensions import Dimension, attach_id
from tillhouse.operators.star import POS_PRODUCT_KEY, POS_STORE_KEY

SMART_STORES = Dimension(
    "dim_store", schemas.SMART_DIM_STORE, "store_key", natural_key=POS_STORE_KEY
)
SMART_PRODUCTS = Dimension(
    "dim_product", schemas.SMART_DIM_PRODUCT, "product_key", natural_key=POS_PRODUCT_KEY
)


def build_smart_date_dimension(df: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct dates in prepared rows."""
    full_date = col("full_date")
    derived_columns = {
        "date_key": smart_date_key(full_date),
        "day_of_week": weekday_name(full_date),
        "year": year(full_date),
        **month_quarter(full_date),
    }
    dates = df.select(col("transaction_date").alias("full_date")).distinct()
    return conform_columns(dates.withColumns(derived_columns), schemas.SMART_DIM_DATE)


def build_smart_time_dimension(df: DataFrame) -> DataFrame:
    """Build the time dimension from the distinct times in prepared rows."""
    full_time = col("full_time")
    derived_columns = {"time_key": smart_time_key(full_time), **time_parts(full_time)}
    times = df.select(col("transaction_time").alias("full_time")).distinct()
    return conform_columns(times.withColumns(derived_columns), schemas.SMART_DIM_TIME)


def build_smart_facts(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the fact table from prepared rows. Only the store and product keys require a lookup."""
    keyed_df = attach_id(attach_id(df, stores, SMART_STORES), products, SMART_PRODUCTS)
    smart_keys = {
        "date_key": smart_date_key(col("transaction_date")),
        "time_key": smart_time_key(col("transaction_time")),
    }
    return conform_columns(keyed_df.withColumns(smart_keys), schemas.SMART_FACT_SALES)
