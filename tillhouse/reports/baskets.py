"""Market basket analysis: product pair affinity and frequent itemsets."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.merging import union_by_name
from tillhouse.reports.receipts import RECEIPT_KEY, get_receipt_lines
from tillhouse.runtime import checkpoint_rows

# Receipts with more products than this are split into blocks of about this size for pair generation.
BLOCK_SIZE = 128

_PAIR_COLUMNS = ["product_a", "product_b"]


def _get_receipt_products(sales_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`receipt`, `product`) purchases and the receipt count."""
    purchase_lines_df = get_receipt_lines(sales_df).filter(
        (col("transaction_qty") > 0) & col("product_detail").isNotNull()
    )
    purchases_df = checkpoint_rows(
        purchase_lines_df.select(
            struct(*RECEIPT_KEY).alias("receipt"),
            col("product_detail").alias("product"),
        ).distinct()
    )
    return purchases_df, purchases_df.select("receipt").distinct().count()


def _find_frequent_products(purchases_df: DataFrame, min_receipts: int) -> DataFrame:
    counts_df = purchases_df.groupBy("product").agg(count("*").alias("receipts"))
    return checkpoint_rows(counts_df.filter(col("receipts") >= min_receipts))


def _count_pairs(purchases_df: DataFrame) -> DataFrame:
    """Count the receipts containing each product pair, given each receipt's block count in `blocks`.

    Each pair of blocks in a receipt forms its own group, which spreads large receipts across tasks.
    """
    block = col("block")
    other_block = col("other")
    block_pairs_df = (
        purchases_df.withColumn("block", pmod(xxhash64("product"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "receipt",
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )
        .agg(collect_list(struct("product", block)).alias("members"))
    )
    exploded_df = block_pairs_df.withColumn("a", explode("members")).withColumn(
        "b", explode("members")
    )
    deduplicated_df = exploded_df.filter(
        "a.product < b.product AND (low = high OR a.block != b.block)"
    )
    pairs_df = deduplicated_df.selectExpr(
        "a.product AS product_a", "b.product AS product_b"
    )
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("pair_receipts"))


def _count_pairs_with_pruning(
    purchases_df: DataFrame, large_receipts_df: DataFrame, min_receipts: int
) -> DataFrame:
    """Return exact counts for a superset of the pairs that appear on at least `min_receipts` receipts.

    A frequent pair must share a receipt outside both products' `min_receipts - 1` largest. Multi-block
    receipts among those are pruned from candidate generation and only used to complete the candidates' counts.
    """
    with_blocks_df = checkpoint_rows(
        lookup(purchases_df, large_receipts_df, ["receipt"]).fillna(1, ["blocks"])
    )
    multi_block_df = with_blocks_df.filter("blocks > 1")
    size_rank = row_number().over(
        Window.partitionBy("product").orderBy(desc("blocks"), desc("receipt"))
    )
    deferred_df = checkpoint_rows(
        multi_block_df.withColumn("place", size_rank)
        .filter(col("place") < min_receipts)
        .select("receipt", "product")
    )
    candidates_df = checkpoint_rows(
        _count_pairs(
            with_blocks_df.join(deferred_df, ["receipt", "product"], "left_anti")
        )
    )

    probe_dfs = [
        candidates_df.join(
            deferred_df.withColumnRenamed("product", join_key), join_key
        ).select(*_PAIR_COLUMNS, "receipt", col(other_key).alias("product"))
        for join_key, other_key in (_PAIR_COLUMNS, reversed(_PAIR_COLUMNS))
    ]
    matched_df = union_by_name(*probe_dfs).join(
        multi_block_df, ["receipt", "product"], "left_semi"
    )
    extra_counts_df = (
        matched_df.select(*_PAIR_COLUMNS, "receipt")
        .distinct()
        .select(*_PAIR_COLUMNS, lit(1).alias("pair_receipts"))
    )
    return (
        candidates_df.unionByName(extra_counts_df)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("pair_receipts").alias("pair_receipts"))
    )


def compute_pair_affinity(
    sales_df: DataFrame, min_receipts: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the product pairs that co-occur on at least `min_receipts` receipts, with their `lift`."""
    purchases_df, receipt_count = _get_receipt_products(sales_df)
    products_df = _find_frequent_products(purchases_df, min_receipts)
    can_broadcast = fits_broadcast(products_df)
    purchases_df = lookup(
        purchases_df, products_df, ["product"], "left_semi", can_broadcast
    )
    block_counts_df = purchases_df.groupBy("receipt").agg(
        F.ceil(count("*") / block_size).alias("blocks")
    )
    large_receipts_df = checkpoint_rows(block_counts_df.filter("blocks > 1"))
    if large_receipts_df.isEmpty():
        pairs_df = _count_pairs(purchases_df.withColumn("blocks", lit(1)))
    else:
        pairs_df = _count_pairs_with_pruning(
            purchases_df, large_receipts_df, min_receipts
        )
    pairs_df = checkpoint_rows(pairs_df.filter(col("pair_receipts") >= min_receipts))
    for side in "ab":
        pairs_df = lookup(
            pairs_df,
            products_df.toDF(f"product_{side}", f"receipts_{side}"),
            [f"product_{side}"],
            small=can_broadcast,
        )
    lift_denominator = col("receipts_a").cast("double") * col("receipts_b")
    return pairs_df.withColumn(
        "lift", col("pair_receipts").cast("double") * receipt_count / lift_denominator
    )


def find_frequent_itemsets(
    sales_df: DataFrame,
    min_receipts: int = 3,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Return itemsets of any size found on at least `min_receipts` receipts and a `min_support` fraction of all receipts.

    Each iteration extends an itemset by one product that sorts after it in a basket containing it.
    Baskets keep only frequent products, whose number is bounded by `min_support`, and identical baskets are merged.
    """
    purchases_df, receipt_count = _get_receipt_products(sales_df)
    min_support_count = max(min_receipts, ceil(min_support * receipt_count))
    baskets_df = (
        lookup(
            purchases_df,
            _find_frequent_products(purchases_df, min_support_count),
            ["product"],
            "left_semi",
        )
        .groupBy("receipt")
        .agg(sort_array(collect_list("product")).alias("later"))
        .selectExpr(
            "CAST(array() AS array<string>) AS products", "later", "1L AS receipts"
        )
    )
    itemset_dfs = []
    while not itemset_dfs or not itemset_dfs[-1].isEmpty():
        merged_df = checkpoint_rows(
            baskets_df.groupBy("products", "later").agg(
                F.sum("receipts").alias("receipts")
            )
        )
        candidates_df = merged_df.select(
            "*", posexplode("later").alias("place", "product")
        ).withColumn("products", array_append("products", col("product")))
        counts_df = candidates_df.groupBy("products").agg(
            F.sum("receipts").alias("receipts")
        )
        itemset_dfs.append(
            checkpoint_rows(counts_df.filter(col("receipts") >= min_support_count))
        )
        extensible_df = candidates_df.filter(col("place") + 1 < size("later"))
        baskets_df = lookup(
            extensible_df, itemset_dfs[-1], ["products"], "left_semi"
        ).withColumn("later", F.slice("later", col("place") + 2, size("later")))
    return union_by_name(*itemset_dfs).select(
        "products", size("products").alias("set_size"), "receipts"
    )
