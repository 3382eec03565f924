"""Snapshot star schema, fully rebuilt from a single input with rank-based date and time ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.numbers import line_total
from tillhouse.functions.times import exact_time
from tillhouse.operators.columns import conform_columns, with_columns_evaluated_once
from tillhouse.operators.dimensions import Dimension, sorted_dense_keys
from tillhouse.operators.filters import (
    REJECT_REASONS,
    ValidationResult,
    drop_invalid_rows,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.star import (
    DATES,
    POS_PRODUCT_KEY,
    POS_STORE_KEY,
    TIMES,
    StarSchema,
)
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import SNAPSHOT_STAR

_SNAPSHOT_REJECT_REASONS = {
    "transaction_id": REJECT_REASONS["transaction_id"],
    "transaction_date": REJECT_REASONS["transaction_date"],
    "_exact_time": REJECT_REASONS["transaction_time"],
    "transaction_qty": REJECT_REASONS["transaction_qty"],
    "store_id": "no_store_id",
    "store_location": "no_location",
    "product_id": "no_product_id",
    "unit_price": "no_price",
}


def validate_snapshot_rows(sales: DataFrame) -> ValidationResult:
    """Reject processed rows with a null in a required column or a malformed time."""
    parsed = with_columns_evaluated_once(
        sales, {"_exact_time": exact_time(col("transaction_time"))}
    )
    return ValidationResult(
        *(
            df.drop("_exact_time")
            for df in drop_invalid_rows(parsed, _SNAPSHOT_REJECT_REASONS)
        )
    )


def ranked_dimension(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension of distinct dates or times, with ids assigned from 0 in ascending order."""
    return dimension.describe(
        sorted_dense_keys(rows, dimension.natural_key, dimension.id)
    )


def build_store_dimension(rows: DataFrame) -> DataFrame:
    """Return the distinct pairs of POS store id and location, sorted by id."""
    return rows.select(*POS_STORE_KEY).distinct().orderBy(*POS_STORE_KEY)


def build_product_dimension(rows: DataFrame) -> DataFrame:
    """Return the distinct combinations of POS product id, price and name, sorted by id.

    An id repeats whenever its price or name changed, so joining facts to this table inflates totals.
    Sorting by all columns spreads the heavily skewed custom-order id across several tasks.
    """
    return rows.select(*POS_PRODUCT_KEY).distinct().orderBy(*POS_PRODUCT_KEY)


def build_snapshot_star(rows: DataFrame) -> StarSchema:
    """Build all five tables from rows that passed `validate_snapshot_rows`."""
    builders = (
        partial(ranked_dimension, rows, dimension) for dimension in (DATES, TIMES)
    )
    dates, times = run_concurrently(rows.sparkSession, builders)
    facts = rows.withColumn("total_amount", line_total())
    for dimension, members in ((DATES, dates), (TIMES, times)):
        id_lookup = members.select(*dimension.natural_key, dimension.id)
        facts = lookup(facts, id_lookup, dimension.natural_key, small=dimension.bounded)
    facts = conform_columns(facts, SNAPSHOT_STAR["fact_sales"])
    return StarSchema(
        dates, times, build_store_dimension(rows), build_product_dimension(rows), facts
    )
