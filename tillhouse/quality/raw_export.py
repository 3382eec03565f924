"""Profile the raw export: column statistics, date coverage, resent transactions and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    get,
    length,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from tillhouse.functions.dates import coerce_date
from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, get_keyed_sales
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.merging import union_by_name
from tillhouse.schemas import SALES_FIELDS


def profile_columns(raw: DataFrame, columns: Sequence[str] = SALES_FIELDS) -> DataFrame:
    """Return one row per string column with its null, blank and distinct counts, maximum length and mode.

    All columns share one scan and one value-count aggregation. Ties for the mode are broken by the smallest value.
    """
    unpivoted = raw.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    zero_counts = raw.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("rows")
    )
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rank"), value))
    )
    return (
        union_by_name(value_counts, zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def find_resent_transactions(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return duplicated transactions with their `copies`, distinct `versions`, and latest quantity and price.

    A single version means exact duplicates; multiple versions mean that a correction was sent.
    """
    versions = (
        get_keyed_sales(raw, rules=rules)
        .groupBy(*SALES_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("row_seq").alias("first"),
            F.max("row_seq").alias("last"),
        )
    )
    transactions = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first_row_seq"),
        F.max("last").alias("last_row_seq"),
        max_by("transaction_qty", "last").alias("kept_qty"),
        max_by("unit_price", "last").alias("kept_price"),
    )
    return transactions.filter("copies > 1")


def summarize_late_arrivals(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """For each sales date, count the lines received after that date and summarize the delay in days.

    Lines are pre-aggregated by date and delay, so the exact 99th percentile does not require sorting them.
    """
    dated_lines = with_columns_evaluated_once(raw, {"sale_date": rules.day()}).filter(
        col("sale_date").isNotNull()
    )
    delay, line_count = col("delay"), col("lines")
    delay_counts = dated_lines.groupBy(
        "sale_date", datediff("received_at", "sale_date").alias("delay")
    ).agg(count("*").alias("lines"), F.max("received_at").alias("received_at"))
    day_window = Window.partitionBy("sale_date")
    reaches_p99 = 100 * F.sum(line_count).over(day_window.orderBy(delay)) >= 99 * F.sum(
        line_count
    ).over(day_window)
    return (
        delay_counts.withColumn("covers_99", reaches_p99)
        .groupBy("sale_date")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(when(delay >= 1, line_count).otherwise(0)).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
            F.min(when(col("covers_99"), delay)).alias("p99_delay_days"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def summarize_date_coverage(
    records: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Count records by `file_name`, `sale_date` and the first matching `date_format`.

    The date and format are both null if no format matches. Records are pre-aggregated by date string,
    so each distinct string is parsed once per file.
    """
    raw_date_counts = records.groupBy("file_name", "transaction_date").count()
    parse_attempts = (
        struct(
            lit(fmt).alias("date_format"),
            coerce_date(col("transaction_date"), [fmt]).alias("sale_date"),
        )
        for fmt in date_formats
    )
    first_match = get(
        F.filter(array(*parse_attempts), lambda attempt: attempt.sale_date.isNotNull()),
        0,
    )
    grouped = raw_date_counts.withColumn("fit", first_match).groupBy(
        "file_name", "fit.date_format", "fit.sale_date"
    )
    return grouped.agg(F.sum("count").alias("record_count"))
