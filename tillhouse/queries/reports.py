"""Dashboard report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.datasets import read_star, read_table
from tillhouse.reports import baskets, products, receipts, star_reports, stores


def sales_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs by month, location and category, with all subtotals."""
    return star_reports.compute_kpi_rollup(read_star(spark, data_dir))


def store_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and revenue rank for each location."""
    return star_reports.compute_monthly_growth(read_star(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and hour of day."""
    return star_reports.aggregate_weekday_hour_sales(read_star(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each location."""
    return star_reports.get_top_products(read_star(spark, data_dir))


def price_drift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly average selling price with its price in the product dimension."""
    return star_reports.compute_price_drift(read_star(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily revenue per store, with a seven-day moving average and month-to-date total."""
    return stores.compute_daily_trend(read_table(spark, data_dir, "sales_data"))


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue outliers relative to each store's median for the same day of week."""
    return stores.detect_daily_anomalies(read_table(spark, data_dir, "sales_data"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity periods (SCD Type 2)."""
    return products.build_price_history(read_table(spark, data_dir, "sales_data"))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with their category share and cumulative share."""
    return products.compute_revenue_pareto(read_table(spark, data_dir, "sales_data"))


def receipt_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipt count, average line count, and mean and median value per store and month."""
    return receipts.aggregate_monthly_receipts(
        read_table(spark, data_dir, "sales_data")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for product pairs bought on the same receipt."""
    return baskets.compute_pair_affinity(read_table(spark, data_dir, "sales_data"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products bought on the same receipt."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "sales_data"))
