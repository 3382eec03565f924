"""Parse CSV lines into columns using each file's own header.

One CSV scan per layout would make the query plan grow with the directory, and could not detect lines with too many
fields. Instead, each header is mapped to the positions of the requested columns, which are joined to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    regexp_replace,
    size,
    transform,
    trim,
    when,
)

from tillhouse.functions.text import has_unclosed_quote, split_fields, unquote
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.joins import lookup

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _fields(line: Column, delimiter: str | None) -> Column:
    if delimiter is not None:
        return split_fields(line, delimiter)
    return when(col("field_delimiter") == ";", split_fields(line, ";")).otherwise(
        split_fields(line, ",")
    )


def parse_headers(first_lines_df: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Add each file's `field_delimiter` and its trimmed column `names`.

    If no delimiter is given, it is inferred as ';' when the header contains one, and ',' otherwise.
    """
    header = regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
    delimiter_col = (
        when(header.contains(";"), ";").otherwise(",")
        if delimiter is None
        else lit(delimiter)
    )
    column_names = transform(
        _fields(header, delimiter), lambda name: trim(unquote(name))
    )
    return first_lines_df.withColumn("field_delimiter", delimiter_col).withColumn(
        "names", column_names
    )


def bind_records(
    lines_df: DataFrame,
    headers_df: DataFrame,
    columns: Sequence[str],
    delimiter: str | None = None,
    quoted_empty: str | None = None,
) -> DataFrame:
    """Parse the non-empty lines after each file's header into string `columns` and a `status`.

    The status is 'overlong' or 'short' for more or fewer fields than the header, and 'ok' otherwise. If `delimiter`
    is given, lines are complete records, and one that ends inside quotes is 'unclosed'. Duplicate header names resolve
    to the first occurrence. Empty and missing fields are null, as are all fields of overlong and unclosed records;
    `""` is read as `quoted_empty`.
    """
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name).cast("int") - 1
    )
    layouts_df = headers_df.select(
        "file_name",
        "field_delimiter",
        col("line_no").alias("header_no"),
        size("names").alias("column_count"),
        positions.alias("positions"),
    )
    text = col("line_text")
    field_count = size("fields")
    expected = col("column_count")
    records_df = lookup(lines_df, layouts_df, ["file_name"], "inner").filter(
        "line_no != header_no AND line_text != ''"
    )
    has_quotes = text.contains('"')
    fields = _fields(text, delimiter)
    is_unclosed = (
        lit(False)
        if delimiter is None
        else has_quotes & has_unclosed_quote(text, delimiter)
    )
    status = (
        when(is_unclosed, "unclosed")
        .when(field_count > expected, "overlong")
        .when(field_count < expected, "short")
    )

    def parse_field(field: Column) -> Column:
        return when(field == '""', lit(quoted_empty).cast("string")).when(
            field != "", unquote(field)
        )

    # Unquoting column by column would make Spark generate a method too long for the JVM to compile.
    records_df = records_df.withColumn(
        "fields", when(has_quotes, transform(fields, parse_field)).otherwise(fields)
    )
    split_df = with_columns_evaluated_once(
        records_df, {"fields": col("fields"), "quoted": has_quotes}
    )
    with_status_df = split_df.withColumn("status", status.otherwise("ok"))
    parsed_df = with_status_df.withColumn(
        "fields", when(col("status").isin("ok", "short"), col("fields"))
    )
    field_exprs = (
        f"get(fields, positions[{index}]) AS {name}"
        for index, name in enumerate(columns)
    )
    value_cols = (
        when(col("quoted") | (col(name) != ""), col(name)).alias(name)
        for name in columns
    )
    return parsed_df.selectExpr(
        *lines_df.columns, "status", "quoted", *field_exprs
    ).select(*lines_df.columns, "status", *value_cols)
