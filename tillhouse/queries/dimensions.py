"""Queries that build dimensions from the operational table and look up surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse.operators import dimensions, smart_keys, star
from tillhouse.operators.columns import create_empty_df
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.joins import lookup
from tillhouse.operators.merging import union_by_name
from tillhouse.plans.screening import resolve_against_star
from tillhouse.plans.star_loads import extend_dimension
from tillhouse.plans.star_upkeep import refresh_product_prices
from tillhouse.queries import staging
from tillhouse.queries.datasets import read_star, read_table
from tillhouse.reports.star_reports import count_table_rows
from tillhouse.runtime import checkpoint_rows, new_scratch_path
from tillhouse.schemas import (
    FACT_SALES,
    PRODUCT_TEXT_COLUMNS,
    SALES_FIELDS,
    SMART_DIM_PRODUCT,
)


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.prepare_star_rows(read_table(spark, data_dir, "sales_data")).passed


def _extend_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Append new members from the operational table and return the dimension with an `is_new` flag."""
    before = staging.stage_star(spark, data_dir).tables[dimension.name]
    after = before.reopened()
    extend_dimension(after, _read_valid_rows(spark, data_dir), dimension)
    new_members_df = after.written_since(before).withColumn("is_new", lit(True))
    return before.read().withColumn("is_new", lit(False)).unionByName(new_members_df)


def dim_product_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after inserting new products with the next ids and their first price."""
    return _extend_dimension(spark, data_dir, star.PRODUCTS)


def dim_store_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension after inserting new locations with the next ids."""
    return _extend_dimension(spark, data_dir, star.STORES)


def dim_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after inserting new dates with the next ids and their calendar attributes."""
    return _extend_dimension(spark, data_dir, star.DATES)


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product dimension after upserting each product's latest price."""
    staged_star = staging.stage_star(spark, data_dir)
    changes_df = refresh_product_prices(
        spark, read_table(spark, data_dir, "sales_data"), staged_star.path
    )
    products_df = staged_star.tables[star.PRODUCTS.name].reopened().read()
    joined_df = products_df.join(
        changes_df.select("product_id", "change_kind"), "product_id", "left"
    )
    return joined_df.fillna("unchanged", ["change_kind"])


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the processed file's latest prices into the product dimension."""
    valid_df = star.prepare_star_rows(
        read_table(spark, data_dir, "processed_sales")
    ).passed
    return dimensions.upsert_members(
        valid_df, read_table(spark, data_dir, "dim_product"), star.PRODUCTS
    )


def smart_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with yyyyMMdd smart keys from the operational table."""
    return smart_keys.build_smart_date_dimension(_read_valid_rows(spark, data_dir))


def smart_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time dimension with HHmmss smart keys from the operational table."""
    return smart_keys.build_smart_time_dimension(_read_valid_rows(spark, data_dir))


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each operational row's four surrogate keys and flag whether all of them resolved."""
    sales_df = read_table(spark, data_dir, "sales_data")
    rejects_path = new_scratch_path(spark, "unresolved")
    resolved_df, unresolved_df = resolve_against_star(
        spark, sales_df, read_star(spark, data_dir), rejects_path
    )
    return resolved_df.withColumn("resolved", lit(True)).unionByName(
        unresolved_df.drop("reasons").withColumn("resolved", lit(False))
    )


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid operational rows that fail a dimension lookup, with their rejection reasons."""
    unresolved_df = star.resolve_keys(
        _read_valid_rows(spark, data_dir), read_star(spark, data_dir)
    ).rejected
    return unresolved_df.select("transaction_id", "reasons")


def attach_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the valid operational rows whose surrogate keys all resolve."""
    resolved_df = star.resolve_keys(
        _read_valid_rows(spark, data_dir), read_star(spark, data_dir)
    ).passed
    return resolved_df.select(*FACT_SALES.names)


def source_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each POS product id to its surrogate key and count the distinct products that have used the id."""
    sales_df = star.normalize_date_time(read_table(spark, data_dir, "sales_data"))
    valid_df = sales_df.dropna(
        subset=["product_id", "transaction_date", "transaction_time"]
    )
    crosswalk_df = dimensions.source_id_crosswalk(
        valid_df, read_table(spark, data_dir, "dim_product"), star.PRODUCTS
    )
    return crosswalk_df.toDF("source_product_id", "star_product_id", "product_count")


def match_existing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product in the operational table with its surrogate key, or null if unmatched."""
    products_df = (
        read_table(spark, data_dir, "sales_data")
        .select(*PRODUCT_TEXT_COLUMNS)
        .distinct()
    )
    return dimensions.attach_id(
        products_df, read_table(spark, data_dir, "dim_product"), star.PRODUCTS
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (store id, location) pair with its earliest sale."""
    members_df = dimensions.distinct_members(
        _read_valid_rows(spark, data_dir), star.POS_STORE_KEY
    )
    return members_df.select(*star.POS_STORE_KEY, "first_row.*")


def sorted_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based dense keys to the processed file's product details, in code point order."""
    sales_df = read_table(spark, data_dir, "processed_sales").dropna(
        subset=["product_detail"]
    )
    return dimensions.sorted_dense_keys(sales_df, ["product_detail"], "detail_id")


def first_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product keys for the smart-key star schema, starting at 1 in order of first appearance."""
    empty_dim_df = create_empty_df(spark, SMART_DIM_PRODUCT)
    return dimensions.find_new_members(
        _read_valid_rows(spark, data_dir), empty_dim_df, smart_keys.SMART_PRODUCTS
    )


def continue_key_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times missing from the time dimension, with ids continuing from its current maximum."""
    return dimensions.find_new_members(
        _read_valid_rows(spark, data_dir),
        read_table(spark, data_dir, "dim_time"),
        star.TIMES,
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the operational table, with their calendar attributes."""
    return star.split_into_star(_read_valid_rows(spark, data_dir)).dim_date


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct times of day in the operational table, with their hour, minute and second."""
    return star.split_into_star(_read_valid_rows(spark, data_dir)).dim_time


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (POS store id, location) pairs in the operational table."""
    return star.split_into_star(_read_valid_rows(spark, data_dir)).dim_store


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (POS product id, price, name) combinations in the operational table."""
    return star.split_into_star(_read_valid_rows(spark, data_dir)).dim_product


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid operational rows to facts that reference dimensions by natural key."""
    return star.split_into_star(_read_valid_rows(spark, data_dir)).fact_sales


def star_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the operational table into the five star schema tables and return their row counts."""
    return count_table_rows(
        row_count=star.split_into_star(_read_valid_rows(spark, data_dir))
    )


def join_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the valid rows back to their four dimensions; null-safe joins keep each row exactly once."""
    sales_df = _read_valid_rows(spark, data_dir)
    join_keys = (
        star.DATES.natural_key,
        star.TIMES.natural_key,
        star.POS_STORE_KEY,
        star.POS_PRODUCT_KEY,
    )
    for dim_df, natural_key in zip(star.split_into_star(sales_df), join_keys):
        sales_df = lookup(sales_df, checkpoint_rows(dim_df), natural_key, "inner")
    return sales_df.select(*SALES_FIELDS, "weekday", "hour")


def key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the only star schema data a load reads: natural keys (as strings), their surrogate keys and fact ids."""
    star_tables = read_star(spark, data_dir)
    key_map_dfs = (
        dimensions.build_key_map(star_tables.members(dimension), dimension).select(
            lit(dimension.name).alias("table_name"),
            concat_ws(" | ", *dimension.natural_key).alias("natural_key"),
            col(dimension.id).alias("member_id"),
        )
        for dimension in star.DIMENSIONS
    )
    fact_keys_df = star_tables.fact_sales.selectExpr(
        "'fact_sales' AS table_name", "transaction_id AS natural_key"
    )
    return union_by_name(*key_map_dfs, fact_keys_df)
