"""Dry runs that preview the effect of a table backfill without running it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from tillhouse.functions.ids import composite_id, normalize_id
from tillhouse.functions.numbers import line_total
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillhouse.operators.joins import join_unskewed
from tillhouse.operators.merging import union_by_name
from tillhouse.periods import DateRange
from tillhouse.schemas import SALES_FIELDS


def count_line_outcomes(
    raw_df: DataFrame,
    table: DataFrame,
    period: DateRange,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a single row of counts, classifying each raw line by the first outcome it matches.

    The outcomes are `bad_date`, `out_of_range`, `no_id`, `superseded` (by a later line), `updated` and
    `inserted`. They sum to `extracted`. The table's row counts before and after are also included.
    """
    day = col("day")
    transaction_number = col("number")
    parsed_df = raw_df.select(
        rules.day().alias("day"), normalize_id(col("transaction_id")).alias("number")
    )
    skip_reason = (
        when(day.isNull(), "bad_date")
        .when(~period.contains(day), "out_of_range")
        .when(transaction_number.isNull(), "no_id")
    )
    lines_df = parsed_df.select(
        when(period.contains(day), composite_id(transaction_number, day)).alias(
            "transaction_id"
        ),
        skip_reason.alias("fault"),
        lit(False).alias("stored"),
    )
    key_counts_df = (
        union_by_name(
            lines_df, table.select("transaction_id", lit(True).alias("stored"))
        )
        .groupBy("transaction_id", "fault")
        .agg(count_if(~col("stored")).alias("lines"), bool_or("stored").alias("stored"))
    )
    line_count = col("lines")
    in_target = col("stored")
    in_batch = col("fault").isNull() & (line_count > 0)

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    return key_counts_df.agg(
        sum_or_zero(line_count).alias("extracted"),
        *(
            sum_or_zero(when(col("fault") == name, line_count)).alias(name)
            for name in ("bad_date", "out_of_range", "no_id")
        ),
        sum_or_zero(when(in_batch, line_count - 1)).alias("superseded"),
        count_if(in_batch & in_target).alias("updated"),
        count_if(in_batch & ~in_target).alias("inserted"),
        count_if(in_target).alias("stored_before"),
        count_if(in_batch | in_target).alias("stored_after"),
    )


def build_change_feed(table: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch rows an upsert would insert or update, with their changed columns, excluding no-op updates."""
    key, *value_cols = SALES_FIELDS
    existing_df = table.select(key, struct(*value_cols).alias("old"))
    changed_cols = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("old")[name]) for name in value_cols}
    )
    in_target = col("old").isNotNull()
    changes_df = join_unskewed(batch_df, existing_df, [key], "left").select(
        key,
        when(in_target, "update").otherwise("insert").alias("change_kind"),
        when(in_target, changed_cols).alias("changed_columns"),
        line_total("old.transaction_qty", "old.unit_price").alias("old_amount"),
        line_total().alias("new_amount"),
    )
    return changes_df.filter(~col("changed_columns").eqNullSafe(""))
