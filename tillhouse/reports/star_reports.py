"""Star schema reports. Facts are enriched by dimension lookups and partially aggregated before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    dense_rank,
    desc,
    grouping_id,
    lag,
    lit,
    rank,
    row_number,
    when,
)

from tillhouse.functions.dates import month_start, weekday_name
from tillhouse.functions.numbers import safe_divide, sales_aggregates, sum_money
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.star import DATES, PRODUCTS, STORES, TIMES, StarSchema
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS, MONEY_TOTAL


def _with_month(star: StarSchema, facts_df: DataFrame, how: str = "left") -> DataFrame:
    return star.attach(
        facts_df,
        DATES,
        month_start(col("transaction_date")).alias("month_start"),
        how=how,
    )


def count_table_rows(**stars: StarSchema) -> DataFrame:
    """Return one row per `table_name`, with a row count column for each named star schema."""
    count_dfs = (
        df.agg(lit(table_name).alias("table_name"), count("*").alias(star_name))
        for star_name, star in stars.items()
        for table_name, df in star._asdict().items()
    )
    return (
        union_by_name(*count_dfs)
        .groupBy("table_name")
        .agg(*(F.sum(column).alias(column) for column in stars))
    )


def monthly_sales_by_location(star: StarSchema) -> DataFrame:
    """Aggregate lines, units and revenue per month and location; unmatched dimension keys are grouped under null."""
    facts_df = star.attach(_with_month(star, star.fact_sales), STORES, "store_location")
    return facts_df.groupBy("month_start", "store_location").agg(
        *sales_aggregates("total_amount")
    )


def monthly_sales_by_store_id(star: StarSchema) -> DataFrame:
    """Aggregate lines, units and revenue per month and store id.

    The store dimension is not joined, because a snapshot star schema repeats a store id for each of its locations.
    """
    grouped = _with_month(star, star.fact_sales).groupBy("month_start", "store_id")
    return grouped.agg(*sales_aggregates("total_amount")).withColumn(
        "units", col("units").cast("long")
    )


def compute_kpi_rollup(star: StarSchema) -> DataFrame:
    """Compute KPIs for every combination of month, location and category, including all subtotals.

    `rollup_level` is a bitmask of the rolled-up columns: 4 for month, 2 for location and 1 for category.
    Facts are pre-aggregated, so the cube's eightfold expansion applies only to the finest-grained groups.
    """
    group_cols = ("month_start", "store_location", "product_category")
    facts_df = star.attach(_with_month(star, star.fact_sales), STORES, "store_location")
    preaggregated_df = (
        star.attach(facts_df, PRODUCTS, "product_category")
        .groupBy(*group_cols)
        .agg(
            *sales_aggregates("total_amount"),
            count("total_amount").alias("priced_lines"),
        )
    )
    cube_df = preaggregated_df.cube(*group_cols).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        safe_divide(F.sum("revenue"), F.sum("priced_lines")).alias("avg_line_amount"),
    )
    return cube_df.select(
        "rollup_level", *group_cols, "line_count", "units", "revenue", "avg_line_amount"
    )


def compute_monthly_growth(star: StarSchema) -> DataFrame:
    """Compute each location's monthly revenue, growth over the previous calendar month, and rank within the month."""
    facts_df = star.attach(
        _with_month(star, star.fact_sales, "inner"), STORES, "store_location"
    )
    monthly_df = (
        facts_df.dropna(subset=["store_location"])
        .groupBy("store_location", "month_start")
        .agg(sum_money("total_amount").alias("revenue"))
    )
    window = Window.partitionBy("store_location").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    prev_revenue = col("previous_revenue")
    return monthly_df.withColumn(
        "previous_revenue", when(is_consecutive, lag("revenue").over(window))
    ).withColumns(
        {
            "growth": when(
                prev_revenue > 0,
                safe_divide(col("revenue") - prev_revenue, prev_revenue),
            ),
            "month_rank": rank().over(
                Window.partitionBy("month_start").orderBy(desc("revenue"))
            ),
        }
    )


def aggregate_weekday_hour_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales per weekday and hour, including revenue averaged over that weekday's trading days."""
    facts_df = star.attach(star.fact_sales, DATES, "transaction_date", how="inner")
    hourly_df = (
        star.attach(facts_df, TIMES, col("hour").alias("sale_hour"), how="inner")
        .groupBy("transaction_date", "sale_hour")
        .agg(*sales_aggregates("total_amount"))
        .withColumn("weekday", weekday_name(col("transaction_date")))
    )
    weekday_window = Window.partitionBy("weekday")
    ranked_df = hourly_df.withColumn(
        "day_no", dense_rank().over(weekday_window.orderBy("transaction_date"))
    )
    return (
        ranked_df.withColumn("days", F.max("day_no").over(weekday_window))
        .groupBy("weekday", "sale_hour")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            F.max("days").cast("long").alias("trading_days"),
            safe_divide(F.sum("revenue"), F.max("days")).alias("revenue_per_day"),
        )
    )


def get_top_products(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each location, breaking ties by name.

    Spark also applies the rank limit before the shuffle, so even a large location shuffles few rows.
    """
    group_cols = ["store_location", *PRODUCT_TEXT_COLUMNS]
    facts_df = star.attach(
        star.attach(star.fact_sales, STORES, "store_location"),
        PRODUCTS,
        *PRODUCT_TEXT_COLUMNS,
    )
    product_sales_df = (
        facts_df.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(*sales_aggregates("total_amount"))
    )
    rank_window = Window.partitionBy("store_location").orderBy(
        desc("revenue"), *PRODUCT_TEXT_COLUMNS
    )
    ranked_df = product_sales_df.withColumn(
        "product_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("product_rank") <= top_n).select(
        "store_location", "product_rank", *PRODUCT_TEXT_COLUMNS, "units", "revenue"
    )


def compute_price_drift(star: StarSchema) -> DataFrame:
    """Compare the average price charged per product and month with the initial price in the product dimension."""
    sold_df = star.fact_sales.filter(
        (col("transaction_qty") > 0) & col("total_amount").isNotNull()
    )
    monthly_df = (
        _with_month(star, sold_df, "inner")
        .groupBy("product_id", "month_start")
        .agg(*sales_aggregates("total_amount"))
    )
    units, revenue = col("units"), col("revenue")
    return star.attach(
        monthly_df, PRODUCTS, col("unit_price").alias("member_price"), how="inner"
    ).select(
        "product_id",
        "month_start",
        units,
        revenue,
        safe_divide(revenue, units).alias("charged_price"),
        "member_price",
        (revenue - units * col("member_price")).cast(MONEY_TOTAL).alias("revenue_gap"),
    )
