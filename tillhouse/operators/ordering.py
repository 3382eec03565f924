"""Row numbers, running totals and medians for data too large to sort in one task.

An unpartitioned window sorts all rows in a single task. These operators range-partition the data,
compute within each partition, and combine the results using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)
from pyspark.sql.types import ArrayType, DataType

from tillhouse.operators.joins import join_natural_keys
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import LONG, SALE_ORDER

PARTITION_ID_COLUMN = "_slice"

Order = Sequence[Column | str]


def nulls_last(names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark's default is nulls first."""
    return [asc_nulls_last(name) for name in names]


def sort_chronological(sales: DataFrame) -> DataFrame:
    """Sort sales by date, time and id, with nulls last."""
    return sales.orderBy(*nulls_last(SALE_ORDER))


def preview(df: DataFrame, order: Order, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows by `order`. Each task keeps only its top rows, avoiding a global sort."""
    return df.orderBy(*order).limit(num_rows)


def sort_with_partition_ids(
    df: DataFrame, order: Order, **extra_columns: Column
) -> DataFrame:
    """Sort `df` and add each row's range partition id as `PARTITION_ID_COLUMN`.

    The result is checkpointed because Spark resamples the partition boundaries on every action.
    """
    return checkpoint_rows(
        df.orderBy(*order).withColumns(
            {PARTITION_ID_COLUMN: spark_partition_id(), **extra_columns}
        )
    )


def _lookup_partition_value(
    values: Mapping[int, object], data_type: DataType
) -> Column:
    """Look up the value for each row's partition in a constant array, passed to Spark as a single literal."""
    values_csv = ",".join(
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    )
    return split(lit(values_csv), ",").cast(ArrayType(data_type))[
        col(PARTITION_ID_COLUMN)
    ]


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add `output_col` with consecutive row numbers by `order`, beginning at `start`."""
    sorted_df = sort_with_partition_ids(
        df, order, **{output_col: monotonically_increasing_id()}
    )
    offsets, next_number = {}, start
    for partition_id, min_id, row_count in sorted(
        sorted_df.groupBy(PARTITION_ID_COLUMN)
        .agg(F.min(output_col), count("*"))
        .collect()
    ):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    return sorted_df.withColumn(
        output_col, col(output_col) + _lookup_partition_value(offsets, LONG)
    ).drop(PARTITION_ID_COLUMN)


def running_totals(df: DataFrame, order: Order, **totals: str) -> DataFrame:
    """For each `name=column`, add `name` as the cumulative sum of `column`, including the current row.

    `order` must have no ties.
    """
    sorted_df = sort_with_partition_ids(df, order)
    sums_df = sorted_df.groupBy(PARTITION_ID_COLUMN).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    partition_sums = sorted(sums_df.collect())
    running_window = (
        Window.partitionBy(PARTITION_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for name, column in totals.items():
        offsets, total = {}, 0
        for row in partition_sums:
            offsets[row[PARTITION_ID_COLUMN]] = total
            total += row[name] or 0
        columns[name] = F.sum(column).over(running_window) + _lookup_partition_value(
            offsets, sums_df.schema[name].dataType
        )
    return sorted_df.withColumns(columns).drop(PARTITION_ID_COLUMN)


def exact_median(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median per group from a frequency table with one row per group and value.

    Only the one or two partitions containing a group's median are searched, regardless of group size.
    """
    sorted_df = sort_with_partition_ids(
        value_counts.select(*group_cols, value_col, col(count_col).alias("weight")),
        [*group_cols, value_col],
    )
    weight = col("weight")
    cumulative_weight = col("through")
    total_weight = col("size")
    contains_median = (2 * cumulative_weight >= total_weight) & (
        2 * (cumulative_weight - weight) <= total_weight
    )

    group_window = Window.partitionBy(*group_cols)
    median_partitions = (
        sorted_df.groupBy(*group_cols, PARTITION_ID_COLUMN)
        .agg(F.sum(weight).alias("weight"))
        .withColumn("size", F.sum(weight).over(group_window))
        .withColumn(
            "through", F.sum(weight).over(group_window.orderBy(PARTITION_ID_COLUMN))
        )
        .filter(contains_median)
        .select(
            *group_cols,
            PARTITION_ID_COLUMN,
            total_weight,
            (cumulative_weight - weight).alias("before"),
        )
    )
    partition_window = Window.partitionBy(*group_cols, PARTITION_ID_COLUMN).orderBy(
        value_col
    )
    return (
        join_natural_keys(
            sorted_df, median_partitions, [*group_cols, PARTITION_ID_COLUMN]
        )
        .withColumn("through", col("before") + F.sum(weight).over(partition_window))
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(
            ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias(output_col)
        )
    )
