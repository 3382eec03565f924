"""Data quality checks for product prices, names and POS product ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    min_by,
    struct,
    when,
)

from tillhouse.functions.numbers import EXCHANGE_RATE, price_band, size_tier
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.near_matches import find_near_matches
from tillhouse.runtime import checkpoint_rows


def check_price_bands(
    sales: DataFrame, exchange_rate: Decimal = EXCHANGE_RATE
) -> DataFrame:
    """Count lines priced outside the expected band, per category and cup size.

    An outlier suggests that currency conversion was applied twice or skipped.
    """
    price = col("unit_price")
    lower_bound, upper_bound = price_band(col("size_tier"), exchange_rate)
    sales_with_tier = sales.filter(price.isNotNull()).withColumn(
        "size_tier", size_tier(col("product_detail"))
    )
    return sales_with_tier.groupBy("product_category", "size_tier").agg(
        count("*").alias("line_count"),
        count_if(price < lower_bound).alias("below_band"),
        count_if(price > upper_bound).alias("above_band"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def find_name_variants(
    sales: DataFrame, products: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each sold product detail missing from the dimension, with its closest match within `max_edits`.

    Matching is case-insensitive, and ties are broken by the lowest product id. The edit distance threshold
    increases one step at a time, so a detail with a close match is never joined to its many more distant candidates.
    """
    detail = col("product_detail")
    detail_counts = (
        sales.filter(detail.isNotNull())
        .groupBy(detail)
        .agg(count("*").alias("line_count"))
    )
    unknown_details = checkpoint_rows(
        detail_counts.join(products, "product_detail", "left_anti").withColumn(
            "probe", lower(detail)
        )
    )
    known_names = products.groupBy(lower(detail).alias("stored")).agg(
        F.min("product_id").alias("match_product_id"),
        min_by(detail, "product_id").alias("match_detail"),
    )
    known_names = checkpoint_rows(known_names)
    unmatched_probes = unknown_details.select("probe")
    best_matches = []
    for threshold in range(max_edits + 1):
        matches = find_near_matches(
            unmatched_probes, known_names.select("stored"), threshold
        )
        best_match = F.min(
            struct("edit_distance", "match_product_id", "match_detail")
        ).alias("match")
        best_matches.append(
            checkpoint_rows(
                lookup(matches, known_names, ["stored"])
                .groupBy("probe")
                .agg(best_match)
            )
        )
        unmatched_probes = checkpoint_rows(
            unmatched_probes.join(best_matches[-1], "probe", "left_anti")
        )
    return unknown_details.join(union_by_name(*best_matches), "probe", "left").select(
        detail,
        "line_count",
        "match.match_product_id",
        "match.match_detail",
        "match.edit_distance",
    )


def group_connected_product_ids(sales: DataFrame) -> DataFrame:
    """Group POS product ids into connected components, where ids that share a product detail are connected.

    Each id gets an edge only to the minimum id for each of its details, which avoids generating all pairs.
    """
    pairs = checkpoint_rows(
        sales.select("product_id", "product_detail").dropna().distinct()
    )
    can_broadcast = fits_broadcast(pairs)
    min_ids = pairs.groupBy("product_detail").agg(F.min("product_id").alias("owner"))
    edges = checkpoint_rows(
        lookup(pairs, min_ids, ["product_detail"], small=can_broadcast)
        .groupBy("product_id", "owner")
        .count()
    )
    roots = component_roots(edges.select("product_id", "owner")).withColumnRenamed(
        "node", "product_id"
    )
    owned_detail_count = F.sum(when(col("product_id") == col("owner"), col("count")))
    component_members = (
        edges.groupBy("product_id")
        .agg(owned_detail_count.alias("owned_details"))
        .join(roots, "product_id", "left")
        .withColumn("family_id", coalesce("root", "product_id"))
    )
    component_stats = component_members.groupBy("family_id").agg(
        count("*").alias("family_ids"), F.sum("owned_details").alias("family_details")
    )
    return lookup(
        component_members.select("product_id", "family_id"),
        component_stats,
        ["family_id"],
        small=can_broadcast,
    )
