"""Low-cost approximate statistics for checking large loads, computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, get_keyed_sales
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.star import PRODUCTS, StarSchema

# Retain 2^14 hashes: counts are exact below that many ids and have a standard error of 0.8% above it.
_SKETCH_LOG_SIZE = 14
_QUANTILE_ACCURACY = 2000


def estimate_distinct_transactions(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count lines and estimate distinct transactions per month, plus a grand total with a null `month_start`.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    monthly_sketches = (
        get_keyed_sales(raw, rules=replace(rules, locations={}))
        .groupBy(month_start(col("transaction_date")).alias("month_start"))
        .agg(
            count("*").alias("lines"),
            theta_sketch_agg("transaction_id", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    rollup_rows = monthly_sketches.withColumn(
        "month_start", explode(array("month_start", lit(None)))
    )
    default_total_row = raw.sparkSession.range(1).select(lit(0).alias("lines"))
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LOG_SIZE))
    return (
        union_by_name(rollup_rows, default_total_row)
        .groupBy("month_start")
        .agg(F.sum("lines").alias("line_count"), estimate.alias("approx_transactions"))
    )


def estimate_amount_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given `percentiles` of line amounts per category, with a rank error of at most 0.05%."""
    priced_facts = star.fact_sales.filter(col("total_amount").isNotNull())
    probabilities = [percentile / 100 for percentile in percentiles]
    category_quantiles = (
        star.attach(priced_facts, PRODUCTS, "product_category")
        .groupBy("product_category")
        .agg(
            count("*").alias("line_count"),
            percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY).alias(
                "approx_amount"
            ),
            lit(list(percentiles)).alias("percentile_no"),
        )
    )
    exploded_quantiles = inline(arrays_zip("percentile_no", "approx_amount"))
    return category_quantiles.select(
        "product_category", "line_count", exploded_quantiles
    ).select("product_category", "percentile_no", "line_count", "approx_amount")


def find_frequent_product_details(raw: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the product details that appear on at least `min_percent` percent of lines with a non-empty detail.

    The first pass finds heavy-hitter candidates with a fixed number of counters, and the second counts only those.
    The unbounded long tail of rare names is never shuffled, and the resulting counts are exact.
    """
    details = raw.filter(col("product_detail") != "").select("product_detail")
    candidates = details.freqItems(["product_detail"], min_percent / 200).first()[0]
    candidate_detail = when(
        col("product_detail").isin(candidates), col("product_detail")
    )
    detail_counts = details.groupBy(candidate_detail.alias("product_detail")).agg(
        count("*").alias("approx_lines")
    )
    counts_with_total = detail_counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("approx_lines").alias("total_lines"),
    )
    return counts_with_total.select(inline("counts"), "total_lines").filter(
        col("product_detail").isNotNull()
        & (100 * col("approx_lines") >= min_percent * col("total_lines"))
    )
