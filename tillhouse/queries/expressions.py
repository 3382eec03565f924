"""Queries that apply individual column expressions to a table and return the results with each row's key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import dates, ids, numbers, times
from tillhouse.functions.draws import RowRandom
from tillhouse.operators import cleaning
from tillhouse.queries.datasets import read_table
from tillhouse.sources.generator import PRODUCT_ID_RANGE, QUANTITY_RANGE

_KEY_COLUMNS = {"pos_export": "row_seq", "sales_data": "transaction_id"}
_DRAWS = RowRandom(seed=0, key=("transaction_id",))


def _select_derived_columns(
    spark: SparkSession, data_dir: str, table: str, columns: Mapping[str, Column]
) -> DataFrame:
    return (
        read_table(spark, data_dir, table)
        .withColumns(dict(columns))
        .select(_KEY_COLUMNS[table], *columns)
    )


def _clock_time() -> Column:
    return times.duration_to_time(col("transaction_time"))


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date as an ISO date, or null if invalid."""
    return _select_derived_columns(
        spark,
        data_dir,
        "pos_export",
        {"sale_date": dates.coerce_date(col("transaction_date"))},
    )


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each raw H:m:s time to HH:mm:ss, or null if invalid."""
    return _select_derived_columns(
        spark,
        data_dir,
        "pos_export",
        {"sale_time": times.normalize_time(col("transaction_time"))},
    )


def coerce_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw time from any POS format to HH:mm:ss, or null if invalid."""
    return _select_derived_columns(
        spark,
        data_dir,
        "pos_export",
        {"sale_time": times.coerce_time(col("transaction_time"))},
    )


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's transaction, store and product ids to integer strings."""
    normalized_ids = {
        name: ids.normalize_id(col(name))
        for name in ("transaction_id", "store_id", "product_id")
    }
    return _select_derived_columns(spark, data_dir, "pos_export", normalized_ids)


def composite_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each raw row's composite id from its transaction number and date, or null if either is missing."""
    transaction_number = ids.normalize_id(col("transaction_id"))
    sale_date = dates.coerce_date(col("transaction_date"))
    return _select_derived_columns(
        spark,
        data_dir,
        "pos_export",
        {"transaction_id": ids.composite_id(transaction_number, sale_date)},
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw price to the reporting currency, rounded half-even to cents."""
    price = numbers.convert_currency(numbers.parse_price(col("unit_price")))
    return _select_derived_columns(spark, data_dir, "pos_export", {"unit_price": price})


def remap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw location to its new name, leaving unmapped locations unchanged."""
    locations_df = read_table(spark, data_dir, "pos_export").select(
        "row_seq", "store_location"
    )
    return cleaning.remap_values(
        locations_df, "store_location", read_table(spark, data_dir, "location_map")
    )


def duration_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored duration since midnight to a time of day."""
    return _select_derived_columns(
        spark, data_dir, "sales_data", {"sale_time": _clock_time()}
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored date as an ISO string."""
    return _select_derived_columns(
        spark,
        data_dir,
        "sales_data",
        {"date_text": dates.format_date(col("transaction_date"))},
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, month, year and weekday from each stored date."""
    return _select_derived_columns(
        spark, data_dir, "sales_data", dates.date_parts(col("transaction_date"))
    )


def month_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month name and quarter from each stored date."""
    return _select_derived_columns(
        spark, data_dir, "sales_data", dates.month_quarter(col("transaction_date"))
    )


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, minute and second from each stored time."""
    return _select_derived_columns(
        spark, data_dir, "sales_data", times.time_parts(_clock_time())
    )


def smart_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored date as a yyyyMMdd integer key."""
    return _select_derived_columns(
        spark,
        data_dir,
        "sales_data",
        {"date_key": dates.smart_date_key(col("transaction_date"))},
    )


def smart_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored time as an HHmmss integer key."""
    return _select_derived_columns(
        spark, data_dir, "sales_data", {"time_key": times.smart_time_key(_clock_time())}
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each operational row's quantity by its own unit price."""
    return _select_derived_columns(
        spark, data_dir, "sales_data", {"total_amount": numbers.line_total()}
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each operational row's quantity to an integer and its amount to floating point."""
    measures = numbers.cast_measures(col("transaction_qty"), numbers.line_value())
    return _select_derived_columns(spark, data_dir, "sales_data", measures)


def seeded_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random time, quantity and product id for each transaction."""
    random_columns = {
        "drawn_time": _DRAWS.time("time"),
        "drawn_qty": _DRAWS.between("quantity", *QUANTITY_RANGE),
        "drawn_product_id": _DRAWS.between("product", *PRODUCT_ID_RANGE),
    }
    return _select_derived_columns(spark, data_dir, "sales_data", random_columns)


def size_tier_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's cup size and a reproducible random POS price within that size's band."""
    detail = col("product_detail")
    price_columns = {
        "size_tier": numbers.size_tier(detail),
        "drawn_price": _DRAWS.price("price", detail),
    }
    return _select_derived_columns(spark, data_dir, "sales_data", price_columns)
