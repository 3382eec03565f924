"""Product-level reports. Product cardinality grows with data volume because of custom orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillhouse.functions.numbers import line_value, safe_divide, sum_money
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import running_totals
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS


def build_price_history(sales_df: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history. Periods are contiguous, and the latest has a null `valid_to`.

    The daily price is the most frequent one, which filters out occasional discounts. Ties go to the higher price.
    """
    date_column = "transaction_date"
    price_column = "unit_price"
    daily_prices_df = (
        sales_df.dropna(subset=[date_column, price_column])
        .groupBy(*PRODUCT_TEXT_COLUMNS, date_column, price_column)
        .count()
        .groupBy(*PRODUCT_TEXT_COLUMNS, date_column)
        .agg(F.max(struct("count", price_column))[price_column].alias(price_column))
    )
    product_window = Window.partitionBy(*PRODUCT_TEXT_COLUMNS).orderBy(date_column)
    flagged_df = daily_prices_df.withColumn(
        "unchanged",
        col(price_column).eqNullSafe(lag(price_column).over(product_window)),
    )
    return flagged_df.filter("NOT unchanged").select(
        *PRODUCT_TEXT_COLUMNS,
        row_number().over(product_window).alias("version_no"),
        price_column,
        col(date_column).alias("valid_from"),
        date_sub(lead(date_column).over(product_window), 1).alias("valid_to"),
    )


def compute_revenue_pareto(sales_df: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their category share and cumulative share of revenue.

    Ranks and running totals are computed over distinct revenue values, so tied products get equal values.
    """
    revenue = col("revenue")
    products_df = checkpoint_rows(
        sales_df.groupBy(*PRODUCT_TEXT_COLUMNS)
        .agg(sum_money(line_value()).alias("revenue"))
        .filter(revenue > 0)
    )
    categories_df = checkpoint_rows(
        products_df.groupBy("product_category").agg(
            F.sum(revenue).alias("category_revenue")
        )
    )
    total_revenue = categories_df.agg(sum_money("category_revenue")).first()[0]
    revenue_groups_df = products_df.groupBy(revenue).agg(
        count("*").alias("tied"), F.sum(revenue).alias("earned")
    )
    ranked_df = running_totals(
        revenue_groups_df,
        [revenue.desc()],
        products_so_far="tied",
        earned_so_far="earned",
    )
    return lookup(
        lookup(products_df, ranked_df, ["revenue"]), categories_df, ["product_category"]
    ).select(
        *PRODUCT_TEXT_COLUMNS,
        revenue,
        (col("products_so_far") - col("tied") + 1).alias("revenue_rank"),
        safe_divide(revenue, col("category_revenue")).alias("category_share"),
        safe_divide(col("earned_so_far"), lit(total_revenue)).alias("cumulative_share"),
    )
