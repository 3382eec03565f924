"""Typed reads, plain writes and row numbering for processed sales CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    desc,
    expr,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from tillhouse.functions.dates import strict_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.ordering import running_totals
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import (
    DATE,
    REQUIRED_UPLOAD_COLUMNS,
    SALES_FIELDS,
    TEXT,
    UPLOADED_SALES,
)
from tillhouse.sources.csv_records import bind_records, parse_headers
from tillhouse.sources.raw_files import find_invalid_headers
from tillhouse.sources.text_files import read_text_files

# Quotes are doubled, backslashes are literal and whitespace is preserved, so strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position within the file.

    Select it immediately after the scan, before any shuffle.
    """
    return struct(
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("line"),
    )


def positions_to_row_numbers(df: DataFrame, position_col: str) -> DataFrame:
    """Convert a `file_position` column of an unfiltered scan to 1-based row numbers, without shuffling the rows."""
    split_key = ["file_path", "file_block_start"]
    positions_df = checkpoint_rows(
        df.select("*", f"{position_col}.*").drop(position_col)
    )
    splits_df = positions_df.groupBy(*split_key).agg(
        count("*").alias("size"), F.max("line").alias("last_line")
    )
    joined_df = lookup(
        positions_df,
        running_totals(splits_df, split_key, rows_so_far="size"),
        split_key,
    )
    return joined_df.withColumn(
        position_col, expr("rows_so_far - (last_line - line)")
    ).select(*df.columns)


def _cast_or_null(field: StructField) -> Column:
    """Cast a string column or return null. Accepts integers like '9.0', written by tools without nullable integers."""
    text = col(field.name)
    if isinstance(field.dataType, IntegralType):
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return text.try_cast(field.dataType)


def _parse_error_expr(message: str, value: Column) -> Column:
    return raise_error(
        format_string(f"%s, line %d: {message}: %s", "file_name", "line_no", value)
    )


def _cast_or_fail(field: StructField) -> Column:
    text = col(field.name)
    if field.dataType in (TEXT, DATE):
        return text if field.dataType == TEXT else strict_date(text)
    cast_error = _parse_error_expr(
        f"{field.name} is no {field.dataType.simpleString()}", text
    )
    return coalesce(_cast_or_null(field), when(text.isNotNull(), cast_error))


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    delimiter: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the columns of `schema`, resolved by each file's header. `keep` may add `file_name` and `line_no`.

    Raises `ValueError` if a file is missing a column. At execution time, the job fails on a value that cannot be
    cast, a date that is not yyyy-MM-dd, or a record with too many fields or an unclosed quote.
    """
    files = read_text_files(spark, path, delimiter)
    headers_df = parse_headers(files.first_lines, delimiter)
    missing_count = size(array_except(lit(schema.names), "names"))
    worst_header = (
        headers_df.withColumn("lacking", missing_count)
        .orderBy(desc("lacking"), "file_name")
        .first()
    )
    if worst_header is None:
        raise ValueError(f"{path} has no file with a header")
    if worst_header.lacking:
        raise ValueError(
            f"{worst_header.file_name} must have the columns {schema.names}; its header is {worst_header.line_text}"
        )
    well_formed = when(col("status").isin("ok", "short"), True).otherwise(
        _parse_error_expr("bad record", col("status"))
    )
    records_df = bind_records(files.lines, headers_df, schema.names, delimiter).filter(
        well_formed
    )
    return records_df.select(
        *keep, *(_cast_or_fail(field).alias(field.name) for field in schema)
    )


def read_uploads(
    spark: SparkSession,
    path: str,
    include: Sequence[str] | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Read uploaded processed files permissively, so that even malformed files can be validated.

    Each row has its `folder` relative to `path`, and `headers_ok` indicates whether that folder's files have identical
    headers with all required columns. Unparseable numbers and all fields of a malformed record are null, but quoted
    empty strings are preserved. A file that is missing a column may have no records to flag, so it yields an extra
    row with `is_record` set to false. `include` and `scratch` are passed to `read_text_files`.
    """
    files = read_text_files(spark, path, ",", include, scratch)
    headers_df = parse_headers(files.first_lines, ",")
    folder = regexp_replace("file_name", "/?[^/]*$", "")
    min_header, max_header = (
        agg_fn("names").over(Window.partitionBy(folder)) for agg_fn in (F.min, F.max)
    )
    has_required = (
        size(array_except(lit(list(REQUIRED_UPLOAD_COLUMNS)), min_header)) == 0
    )
    folders_df = headers_df.select(
        "file_name",
        folder.alias("folder"),
        ((min_header == max_header) & has_required).alias("headers_ok"),
    )
    records_df = bind_records(
        files.lines, headers_df, SALES_FIELDS, ",", quoted_empty=""
    )
    df = lookup(
        union_by_name(
            records_df, find_invalid_headers(headers_df, REQUIRED_UPLOAD_COLUMNS)
        ),
        folders_df,
        ["file_name"],
    )
    typed_cols = (_cast_or_null(field).alias(field.name) for field in UPLOADED_SALES)
    return df.select(
        "folder",
        "headers_ok",
        col("status").isNotNull().alias("is_record"),
        *typed_cols,
    )


def write_csv(
    df: DataFrame, path: str, delimiter: str = ",", partition_cols: Sequence[str] = ()
) -> None:
    """Write CSV files with headers to a new directory, partitioned by `partition_cols`."""
    df.write.partitionBy(*partition_cols).options(**CSV_OPTIONS, sep=delimiter).csv(
        str(path)
    )
