"""Incremental star schema: four dimensions with surrogate keys, and one fact row per transaction."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse import schemas
from tillhouse.functions.dates import coerce_date, date_parts
from tillhouse.functions.numbers import line_total
from tillhouse.functions.times import time_of_day, time_parts
from tillhouse.operators.dimensions import (
    Dimension,
    attach_attributes,
    attach_id,
    find_duplicate_member_ids,
)
from tillhouse.operators.filters import ValidationResult, drop_invalid_rows
from tillhouse.operators.joins import join_unskewed, lookup
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS

DATES = Dimension(
    "dim_date",
    schemas.DIM_DATE,
    "date_id",
    natural_key=("transaction_date",),
    derived=lambda: date_parts(col("transaction_date")),
    bounded=True,
)
TIMES = Dimension(
    "dim_time",
    schemas.DIM_TIME,
    "time_id",
    natural_key=("transaction_time",),
    derived=lambda: time_parts(col("transaction_time")),
    bounded=True,
)
STORES = Dimension(
    "dim_store", schemas.DIM_STORE, "store_id", natural_key=("store_location",)
)
PRODUCTS = Dimension(
    "dim_product",
    schemas.DIM_PRODUCT,
    "product_id",
    natural_key=PRODUCT_TEXT_COLUMNS,
    carried=("unit_price",),
)
DIMENSIONS = (DATES, TIMES, STORES, PRODUCTS)
UNRESOLVED_KEY_REASONS = {
    dimension.id: f"not_in_{dimension.name}" for dimension in DIMENSIONS
}

# Columns that identify a store and a product in the point-of-sale (POS) system.
POS_STORE_KEY = ("store_id", "store_location")
POS_PRODUCT_KEY = ("product_id", "unit_price", *PRODUCT_TEXT_COLUMNS)


class StarSchema(NamedTuple):
    """The four dimension tables and the fact table of a star schema."""

    dim_date: DataFrame
    dim_time: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the table for `dimension`."""
        return getattr(self, dimension.name)

    def attach(
        self,
        facts: DataFrame,
        dimension: Dimension,
        *columns: str | Column,
        how: str = "left",
    ) -> DataFrame:
        """Join dimension `columns` onto facts; an 'inner' join drops unmatched facts."""
        return attach_attributes(
            facts, self.members(dimension), dimension, *columns, how=how
        )


def normalize_date_time(sales: DataFrame) -> DataFrame:
    """Convert the transaction date to a date type and the time to HH:mm:ss, regardless of source types."""
    column_types = schemas.get_column_types(sales.schema)
    if column_types["transaction_date"] != schemas.DATE:
        sales = sales.withColumn(
            "transaction_date", coerce_date(col("transaction_date"))
        )
    normalized_time = time_of_day(
        col("transaction_time"), column_types["transaction_time"]
    )
    return sales.withColumn("transaction_time", normalized_time)


def with_star_columns(sales: DataFrame) -> DataFrame:
    """Normalize the date and time and add `total_amount`, as the star schema requires."""
    return normalize_date_time(sales).withColumn("total_amount", line_total())


def prepare_star_rows(sales: DataFrame) -> ValidationResult:
    """Prepare operational rows for a star schema, rejecting those missing an id, date, time or quantity."""
    return drop_invalid_rows(with_star_columns(sales))


def split_into_star(df: DataFrame) -> StarSchema:
    """Split prepared rows into distinct dimension members and facts that reference them by natural key.

    This is the export format for a warehouse that assigns its own surrogate keys.
    """
    dates, times = (
        df.select(*dimension.natural_key).distinct().withColumns(dimension.derived())
        for dimension in (DATES, TIMES)
    )
    facts = df.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "store_id",
        "product_id",
        "transaction_qty",
        "total_amount",
    )
    return StarSchema(
        dates,
        times,
        df.select(*POS_STORE_KEY).distinct(),
        df.select(*POS_PRODUCT_KEY).distinct(),
        facts,
    )


def attach_surrogate_keys(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add the four surrogate keys to prepared rows, with null where no dimension member matches.

    Members are looked up by natural key. POS ids are ignored because they are reused over time.
    """
    for dimension in DIMENSIONS:
        df = attach_id(df, star.members(dimension), dimension)
    return df


def resolve_keys(df: DataFrame, star: StarSchema) -> ValidationResult:
    """Add the four surrogate keys and reject rows where any key is unresolved."""
    return drop_invalid_rows(attach_surrogate_keys(df, star), UNRESOLVED_KEY_REASONS)


def flatten(star: StarSchema) -> DataFrame:
    """Left join the facts to all four dimensions; attributes are null for unmatched keys."""
    facts = star.attach(star.fact_sales, DATES, "transaction_date", "weekday")
    facts = star.attach(
        facts, TIMES, "transaction_time", col("hour").alias("sale_hour")
    )
    facts = star.attach(facts, STORES, "store_location")
    return star.attach(
        facts, PRODUCTS, *PRODUCT_TEXT_COLUMNS, col("unit_price").alias("member_price")
    )


def denormalize_facts(star: StarSchema, *extra_columns: str) -> DataFrame:
    """Return the fact columns with their date, time, location and product attributes, plus `extra_columns`."""
    attributes = (
        "transaction_date",
        "transaction_time",
        "store_location",
        *PRODUCT_TEXT_COLUMNS,
        *extra_columns,
    )
    return flatten(star).select(*schemas.FACT_SALES.names, *attributes)


def dates_with_facts(star: StarSchema) -> DataFrame:
    """Return the date dimension rows referenced by at least one fact."""
    return star.dim_date.join(
        star.fact_sales.select("date_id").distinct(), "date_id", "left_semi"
    )


def restate_facts(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Update fact quantities and amounts from the operational rows, flagging changes in `restated`.

    Operational rows with a null quantity or price are ignored.
    """
    updates = sales.select(
        "transaction_id",
        col("transaction_qty").alias("new_qty"),
        line_total().alias("new_amount"),
    ).dropna()
    is_unchanged = (col("transaction_qty") == col("new_qty")) & col(
        "total_amount"
    ).eqNullSafe(col("new_amount"))
    updated_facts = join_unskewed(
        facts, updates, ["transaction_id"], "left"
    ).withColumns(
        {
            "transaction_qty": coalesce("new_qty", "transaction_qty"),
            "total_amount": coalesce("new_amount", "total_amount"),
            "restated": col("new_qty").isNotNull() & ~is_unchanged,
        }
    )
    return updated_facts.drop("new_qty", "new_amount")


def remap_fact_keys(star: StarSchema) -> DataFrame:
    """Remap facts to the lowest id among duplicate stores and products, flagging changes in `repointed`."""
    facts = star.fact_sales.withColumn("repointed", lit(False))
    for dimension in (STORES, PRODUCTS):
        facts = lookup(
            facts,
            find_duplicate_member_ids(star.members(dimension), dimension),
            [dimension.id],
        )
        remapped_columns = {
            dimension.id: coalesce("kept_id", dimension.id),
            "repointed": col("repointed") | col("kept_id").isNotNull(),
        }
        facts = facts.withColumns(remapped_columns).drop("kept_id")
    return facts
