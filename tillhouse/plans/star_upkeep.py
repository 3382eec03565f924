"""Jobs that correct or export a stored star schema. Regular loads are append-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.dimensions import find_duplicate_member_ids, upsert_members
from tillhouse.operators.star import (
    PRODUCTS,
    STORES,
    flatten,
    remap_fact_keys,
    restate_facts,
    prepare_star_rows,
)
from tillhouse.plans.runs import Source, read_operational_rows
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import DATE, INT, MONEY, PRODUCT_TEXT_COLUMNS, TEXT, build_schema
from tillhouse.sources.stars import StoredStar
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import sale_day, upsert_into

FLAT_EXTRACT = TableLayout(
    build_schema(
        ["transaction_id"],
        transaction_id=TEXT,
        transaction_date=DATE,
        weekday=TEXT,
        transaction_time=TEXT,
        sale_hour=INT,
        store_location=TEXT,
        **dict.fromkeys(PRODUCT_TEXT_COLUMNS, TEXT),
        member_price=MONEY,
        transaction_qty=INT,
        total_amount=MONEY,
    ),
    partition=sale_day,
    by_calendar=True,
)


def restate_star(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Apply corrected quantities and prices to existing facts and return the updated facts."""
    sales_df = read_operational_rows(spark, source)
    fact_table = StoredStar(spark, target).facts
    restated_df = checkpoint_rows(
        restate_facts(fact_table.read(), sales_df).filter("restated").drop("restated")
    )
    upsert_into(fact_table, restated_df)
    return restated_df


def merge_duplicate_members(spark: SparkSession, target: str) -> DataFrame:
    """Deduplicate stores and products, keeping the lowest ID of each, and return the remapped facts.

    Foreign keys are remapped before any member is deleted, so an interrupted run leaves no orphaned facts.
    """
    stored_star = StoredStar(spark, target)
    star = stored_star.read()
    remapped_df = checkpoint_rows(
        remap_fact_keys(star).filter("repointed").drop("repointed")
    )
    upsert_into(stored_star.facts, remapped_df)
    for dimension in (STORES, PRODUCTS):
        members_df = star.members(dimension)
        duplicate_ids_df = find_duplicate_member_ids(members_df, dimension)
        if not duplicate_ids_df.isEmpty():
            stored_star.tables[dimension.name].replace(
                members_df.join(duplicate_ids_df, dimension.id, "left_anti")
            )
    return remapped_df


def refresh_product_prices(
    spark: SparkSession, source: Source, target: str
) -> DataFrame:
    """Update each product to its latest price, preserving existing IDs and inserting new products.

    Returns the rows that changed, with a `change_kind` of 'inserted' or 'updated'.
    """
    valid_df = prepare_star_rows(read_operational_rows(spark, source)).passed
    table = StoredStar(spark, target).tables[PRODUCTS.name]
    members_df = checkpoint_rows(upsert_members(valid_df, table.read(), PRODUCTS))
    changed_df = members_df.filter(col("change_kind") != "unchanged")
    if not changed_df.isEmpty():
        table.replace(members_df)
    return changed_df


def write_flat_extract(spark: SparkSession, source: str, target: str) -> int:
    """Overwrite the denormalized dashboard table with one row per fact in the star schema at `source`."""
    flattened_df = flatten(StoredStar(spark, source).read())
    return StoredTable.ensure(spark, target, FLAT_EXTRACT).replace(flattened_df)
