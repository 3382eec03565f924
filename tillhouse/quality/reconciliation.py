"""Reconcile targets that should hold the same sales, and audit the star schema's referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import line_total, line_value, sum_money
from tillhouse.operators.dimensions import attach_attributes
from tillhouse.operators.filters import filter_date_range
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.star import DATES, DIMENSIONS, StarSchema
from tillhouse.periods import DateRange


def reconcile_table_with_star(
    sales: DataFrame, star: StarSchema, period: DateRange
) -> DataFrame:
    """Return the transactions in `period` that are missing from one side or differ in date, quantity or amount."""
    table_side = filter_date_range(sales, period).select(
        "transaction_id",
        col("transaction_date").alias("table_date"),
        col("transaction_qty").alias("table_qty"),
        line_total().alias("table_amount"),
    )
    dates = filter_date_range(star.dim_date, period)
    star_side = attach_attributes(
        star.fact_sales, dates, DATES, "transaction_date", how="inner"
    ).selectExpr(
        "transaction_id",
        "transaction_date AS star_date",
        "transaction_qty AS star_qty",
        "total_amount AS star_amount",
    )
    values_match = expr(
        "table_date = star_date AND table_qty <=> star_qty AND table_amount <=> star_amount"
    )
    status = (
        when(col("star_date").isNull(), "missing_in_star")
        .when(col("table_date").isNull(), "missing_in_table")
        .when(~values_match, "different")
    )
    compared_columns = [
        f"{side}_{field}"
        for field in ("date", "qty", "amount")
        for side in ("table", "star")
    ]
    joined = table_side.join(star_side, "transaction_id", "full")
    return joined.select(
        "transaction_id", status.alias("status"), *compared_columns
    ).dropna(subset=["status"])


def reconcile_file_with_table(processed: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each side's row count, revenue and unmatched transaction count per date, and whether they reconcile."""
    key_columns = ("transaction_date", "transaction_id")
    sides = (
        df.select(
            *key_columns,
            lit(1).alias(f"{side}_row"),
            line_value().alias(f"{side}_value"),
        )
        for side, df in (("file", processed), ("table", sales))
    )
    transactions = (
        union_by_name(*sides)
        .groupBy(*key_columns)
        .agg(
            count("file_row").alias("in_file"),
            count("table_row").alias("in_table"),
            F.sum("file_value").alias("file_value"),
            F.sum("table_value").alias("table_value"),
        )
    )
    daily_totals = transactions.groupBy("transaction_date").agg(
        F.sum("in_file").alias("file_rows"),
        F.sum("in_table").alias("table_rows"),
        sum_money("file_value").alias("file_revenue"),
        sum_money("table_value").alias("table_revenue"),
        count_if(col("in_table") == 0).alias("only_in_file"),
        count_if(col("in_file") == 0).alias("only_in_table"),
    )
    return daily_totals.withColumn(
        "in_step",
        expr("only_in_file + only_in_table = 0 AND file_revenue = table_revenue"),
    )


def audit_star(star: StarSchema) -> DataFrame:
    """Count duplicate members, unused members and orphaned facts for each dimension.

    The fact table is scanned once for all four dimensions and partially aggregated by id before any shuffle.
    """
    foreign_keys = array(
        *(
            struct(lit(d.name).alias("dimension_name"), col(d.id).alias("id"))
            for d in DIMENSIONS
        )
    )
    fact_references = star.fact_sales.select(
        inline(foreign_keys), "total_amount", lit(False).alias("is_member")
    )
    members, distinct_counts = [], []
    for dimension in DIMENSIONS:
        dimension_df = star.members(dimension)
        name_col = lit(dimension.name).alias("dimension_name")
        members.append(
            dimension_df.select(
                name_col, col(dimension.id).alias("id"), lit(True).alias("is_member")
            )
        )
        natural_keys = dimension_df.select(*dimension.natural_key).distinct()
        distinct_counts.append(
            natural_keys.agg(name_col, count("*").alias("natural_keys"))
        )

    is_member = col("is_member")
    fact_count = col("facts")
    id_stats = (
        union_by_name(fact_references, *members)
        .groupBy("dimension_name", "id")
        .agg(
            bool_or(is_member).alias("is_member"),
            count_if(~is_member).alias("facts"),
            F.sum("total_amount").alias("amount"),
        )
    )
    return (
        union_by_name(id_stats, *distinct_counts)
        .groupBy("dimension_name")
        .agg(
            count_if(is_member).alias("member_rows"),
            (count_if(is_member) - F.sum("natural_keys")).alias("duplicate_rows"),
            count_if(fact_count == 0).alias("unused_rows"),
            F.sum(when(~is_member, fact_count).otherwise(0)).alias("orphan_facts"),
            count_if(~is_member).alias("orphan_ids"),
            sum_money(when(~is_member, col("amount"))).alias("orphan_amount"),
        )
    )
