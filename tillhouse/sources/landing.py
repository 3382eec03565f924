"""Profile CSV files in a landing folder, where delimiters, columns and column order vary by file.

Each function takes all lines, with columns `file_name`, `line_no` and `line_text`. Records never span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, size, when

from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.merging import keep_first
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources.csv_records import bind_records, parse_headers


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its header line, `field_delimiter` and trimmed column `names`."""
    return checkpoint_rows(
        parse_headers(keep_first(lines_df, ["file_name"], ["line_no"]))
    )


def check_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's delimiter, missing and extra columns, and counts of data, short and overlong lines."""
    headers_df = read_headers(lines_df)
    status = col("status")
    line_counts_df = (
        bind_records(lines_df, headers_df, SALES_FIELDS)
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            count_if(status == "short").alias("short_lines"),
            count_if(status == "overlong").alias("long_lines"),
        )
    )
    is_accepted = array_contains("names", "transaction_date")
    return (
        headers_df.join(line_counts_df, "file_name", "left")
        .fillna(0, ["data_lines", "short_lines", "long_lines"])
        .select(
            "file_name",
            "field_delimiter",
            size("names").alias("column_count"),
            concat_matching_names(
                {name: ~array_contains("names", name) for name in SALES_FIELDS}
            ).alias("missing_columns"),
            size(F.filter("names", lambda name: ~name.isin(*SALES_FIELDS))).alias(
                "extra_columns"
            ),
            is_accepted.alias("accepted"),
            "data_lines",
            when(is_accepted, col("short_lines")).alias("short_lines"),
            when(is_accepted, col("long_lines")).alias("long_lines"),
        )
    )
