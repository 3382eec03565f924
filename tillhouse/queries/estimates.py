"""Queries for sketch-based approximations and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.categories import classify_new_products
from tillhouse.models.elasticity import price_elasticity
from tillhouse.models.forecast import forecast_demand
from tillhouse.models.store_clusters import cluster_stores
from tillhouse.periods import DateRange
from tillhouse.quality import id_filter, sketches
from tillhouse.queries.datasets import read_star, read_table
from tillhouse.reports import receipts
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.tables import StoredTable


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transactions in the raw export, per month and overall."""
    return sketches.estimate_distinct_transactions(
        read_table(spark, data_dir, "pos_export")
    )


def approx_receipts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate receipt counts per month and category, with rollup totals, from stored daily sketches."""
    sketch_table = StoredTable.create(
        spark, new_scratch_path(spark, "receipt-sketches"), receipts.RECEIPT_SKETCHES
    )
    sketch_table.replace(
        receipts.sketch_receipts(read_table(spark, data_dir, "sales_data"))
    )
    return receipts.estimate_receipts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts per category."""
    return sketches.estimate_amount_quantiles(read_star(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that appear in at least 1% of the raw rows."""
    return sketches.find_frequent_product_details(
        read_table(spark, data_dir, "pos_export")
    )


def approx_new_fact_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a stored fact id filter for each operational row and return approximate and exact membership."""
    facts_df = read_table(spark, data_dir, "fact_sales")
    stored_filter = id_filter.write_id_filter(
        facts_df, new_scratch_path(spark, "id-filter")
    )
    probed_df = id_filter.probe_id_filter(
        read_table(spark, data_dir, "sales_data").select("transaction_id"),
        stored_filter,
    )
    return id_filter.confirm_stored_ids(probed_df, facts_df).select(
        "transaction_id", "is_stored", "maybe_stored"
    )


def store_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stores into four clusters by their hourly sales distribution."""
    return cluster_stores(read_table(spark, data_dir, "sales_data"))


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's forecast and actual units for the last two weeks of January 2025."""
    return forecast_demand(
        read_table(spark, data_dir, "sales_data"),
        DateRange.parse("2025-01-18", "2025-01-31"),
    )


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each product that was not sold before December 2024."""
    return classify_new_products(
        read_table(spark, data_dir, "sales_data"), trained_before=date(2024, 12, 1)
    )


def price_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return price_elasticity(read_star(spark, data_dir))
