"""Generate seeded synthetic POS sales lines for test environments and load sizing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from tillhouse.functions.draws import RowRandom
from tillhouse.operators.columns import conform_columns
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import number_rows, running_totals
from tillhouse.operators.star import POS_STORE_KEY
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS, RAW_SALES

# Inclusive ranges for generated quantities and POS product IDs.
QUANTITY_RANGE = (1, 3)
PRODUCT_ID_RANGE = (1, 100)

_LINES_PER_BLOCK = 10_000


def _sample_hierarchy(
    lines_df: DataFrame,
    options_df: DataFrame,
    levels: Sequence[Sequence[str]],
    rng: RowRandom,
) -> DataFrame:
    """Assign each line a row from `options_df`, sampling uniformly at each level of the hierarchy.

    Nodes are numbered in sorted order at each level, so a node's children form a contiguous range.
    """
    level_dfs, nodes_df = [], options_df
    for depth in range(len(levels), 0, -1):
        path_columns = [name for level in levels[:depth] for name in level]
        if level_dfs:
            nodes_df = nodes_df.groupBy(*path_columns).agg(
                F.min("_node").alias("_low"), F.max("_node").alias("_high")
            )
        else:
            nodes_df = nodes_df.select(*path_columns).distinct()
        nodes_df = number_rows(nodes_df, path_columns, "_node")
        level_dfs.insert(0, nodes_df.drop(*path_columns) if level_dfs else nodes_df)
    root_count = nodes_df.count()
    if not root_count and not lines_df.isEmpty():
        raise ValueError(f"there is no {' and '.join(levels[0])} to choose from")
    lines_df = lines_df.withColumns({"_low": lit(1), "_high": lit(root_count)})
    for level, nodes_df in zip(levels, level_dfs):
        sampled_df = lines_df.withColumn(
            "_node", rng.between(level[0], col("_low"), col("_high"))
        )
        lines_df = lookup(sampled_df.drop("_low", "_high"), nodes_df, ["_node"])
    return lines_df.drop("_node")


def _generate_numbered_lines(
    dates_df: DataFrame, lines_per_day: int, seed: int
) -> DataFrame:
    """Generate each day's lines, numbered across all days. Days are split into blocks for parallelism."""
    line_count = RowRandom(seed, ("transaction_date",)).between(
        "lines", lines_per_day // 2, lines_per_day * 2
    )
    daily_counts_df = running_totals(
        dates_df.withColumn("size", line_count), ["transaction_date"], last="size"
    )
    last_seq = col("last")
    block_start = col("start")
    block_starts = sequence(last_seq - col("size") + 1, last_seq, lit(_LINES_PER_BLOCK))
    blocks_df = daily_counts_df.filter("size > 0").withColumn(
        "start", explode(block_starts)
    )
    repartitioned_df = blocks_df.repartition(
        dates_df.sparkSession.sparkContext.defaultParallelism, block_start
    )
    row_numbers = sequence(
        block_start, least(block_start + _LINES_PER_BLOCK - 1, last_seq)
    )
    return repartitioned_df.select(
        "transaction_date", explode(row_numbers).alias("row_seq")
    )


def generate_sales(
    dates_df: DataFrame,
    stores_df: DataFrame,
    products_df: DataFrame,
    lines_per_day: int,
    seed: int = 0,
) -> DataFrame:
    """Generate raw POS sales lines deterministically, regardless of partitioning.

    Args:
        dates_df: Distinct `transaction_date` values to generate sales for.
        stores_df: `store_id` and `store_location` pairs, sampled uniformly.
        products_df: Product text columns, sampled by category, then type, then detail.
        lines_per_day: Baseline daily volume. Each day gets between half and twice this many lines.
    """
    rng = RowRandom(seed, ("row_seq",))
    lines_df = _generate_numbered_lines(
        dates_df.select("transaction_date"), lines_per_day, seed
    )
    lines_df = _sample_hierarchy(lines_df, stores_df, [POS_STORE_KEY], rng)
    lines_df = _sample_hierarchy(
        lines_df, products_df, [[name] for name in PRODUCT_TEXT_COLUMNS], rng
    )
    generated_columns = {
        "transaction_id": col("row_seq"),
        "transaction_time": rng.time("transaction_time"),
        "transaction_qty": rng.between("transaction_qty", *QUANTITY_RANGE),
        "product_id": rng.between("product_id", *PRODUCT_ID_RANGE),
        "unit_price": rng.price("unit_price", col("product_detail")),
    }
    return conform_columns(
        lines_df.withColumns(generated_columns), RAW_SALES, keep=["row_seq"]
    )
