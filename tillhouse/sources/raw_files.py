"""Readers for raw sales files from POS exports and the hubs' landing folder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    size,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources.csv_records import bind_records, parse_headers
from tillhouse.sources.text_files import LINE_KEY, read_text_files
from tillhouse.storage import Folder

RAW_DELIMITER = ";"

_MAX_REPORTED_NAMES = 100


class RawFiles(NamedTuple):
    """The result of parsing a set of raw files.

    Attributes:
        records: Records from the accepted files, as returned by `bind_records`.
        refused: The `file_name`, header and rejection `reasons` of each rejected file.
    """

    records: DataFrame
    refused: DataFrame

    def lines(self) -> DataFrame:
        """Union the records and rejected files so that a load only has to read the files once.

        Arrival order is given by (`source_file`, `row_seq`): the file name and line number, or null and the record's
        own sequence number if it has one. Malformed records, whose fields would be misaligned or truncated, and
        rejected files have a `fault` and their `line_text` instead of sales fields.
        """
        source_seq = col("row_seq").try_cast("long")
        status = col("status")
        reject_reason = when(status == "overlong", "overlong_line").when(
            status == "unclosed", "unclosed_quote"
        )
        records_df = self.records.select(
            when(source_seq.isNull(), col("file_name")).alias("source_file"),
            coalesce(source_seq, "line_no").alias("row_seq"),
            "received_at",
            *SALES_FIELDS,
            reject_reason.alias("fault"),
            when(reject_reason.isNotNull(), col("line_text")).alias("line_text"),
        )
        rejected_df = self.refused.selectExpr(
            "file_name AS source_file", "0L AS row_seq", "reasons AS fault", "line_text"
        )
        return union_by_name(records_df, rejected_df)

    def numbered_records(self) -> DataFrame:
        """Return each record's status and sales fields with a `record_no` that starts at 1 in each file."""
        numbered_df = number_rows(
            self.records.select(*LINE_KEY, "status", *SALES_FIELDS), LINE_KEY, "number"
        )
        offsets_df = checkpoint_rows(
            numbered_df.groupBy("file_name").agg(F.min("number").alias("first_number"))
        )
        return lookup(numbered_df, offsets_df, ["file_name"]).selectExpr(
            "file_name",
            "number - first_number + 1 AS record_no",
            "status",
            *SALES_FIELDS,
        )

    def refused_names(self) -> tuple[str, ...]:
        """Return the first 100 rejected file names for reporting. The rejects table has the full list."""
        return tuple(
            name
            for (name,) in self.refused.select("file_name")
            .orderBy("file_name")
            .take(_MAX_REPORTED_NAMES)
        )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows of `RawFiles.lines` with a non-null `fault`, formatted as rejects."""
    return lines_df.dropna(subset="fault").selectExpr(
        "source_file", "row_seq", "line_text", "fault AS reasons"
    )


def find_invalid_headers(
    headers_df: DataFrame, required: Sequence[str] = ("transaction_date",)
) -> DataFrame:
    """Return the files whose header is missing a `required` column."""
    missing_columns = array_except(lit(list(required)), "names")
    reasons = when(
        array_contains(missing_columns, "transaction_date"), "no_date_column"
    ).otherwise("missing_column")
    return headers_df.filter(size(missing_columns) > 0).select(
        "file_name", "line_text", reasons.alias("reasons")
    )


def read_raw_files(
    spark: SparkSession,
    path: str,
    delimiter: str | None = RAW_DELIMITER,
    required: Sequence[str] = ("transaction_date",),
    only: Sequence[str] | None = None,
    scratch: str | None = None,
) -> RawFiles:
    """Read `path` recursively, parsing each file with its own header; raise `FileNotFoundError` if nothing is found.

    If `delimiter` is set, quoted fields may span lines. Otherwise it is inferred from each file's header and every
    line is one record. A file is rejected if it is missing a `required` column or its name starts with a dot or an
    underscore, since Spark skips such files. See `read_text_files` for `only` and `scratch`.
    """
    files = read_text_files(spark, path, delimiter, only, scratch)
    headers_df = parse_headers(files.first_lines, delimiter)
    rejected_df = find_invalid_headers(headers_df, required)
    if only is None and (hidden_files := Folder(spark, path).hidden_files()):
        hidden_df = spark.range(1).select(explode(lit(hidden_files)).alias("file_name"))
        rejected_df = union_by_name(
            rejected_df, hidden_df.withColumn("reasons", lit("hidden_name"))
        )
    valid_headers_df = headers_df.filter(
        size(array_except(lit(list(required)), "names")) == 0
    )
    return RawFiles(
        bind_records(
            files.lines,
            valid_headers_df,
            ["row_seq", "received_at", *SALES_FIELDS],
            delimiter,
        ),
        rejected_df,
    )


def read_raw_export(
    spark: SparkSession,
    path: str,
    delimiter: str = RAW_DELIMITER,
    null_tokens: Sequence[str] = (),
    required: Sequence[str] = ("transaction_date",),
) -> DataFrame:
    """Read an export as `RawFiles.lines`, replacing `null_tokens` such as 'NA' with null in the sales fields.

    Raises:
        FileNotFoundError: If nothing is found at `path`.
        ValueError: If the export has rejected files and no records.
    """
    files = read_raw_files(spark, path, delimiter, required)
    if not files.refused.isEmpty() and files.records.isEmpty():
        raise ValueError(
            f"{path} has no lines under a header with {', '.join(required)}: {files.refused_names()}"
        )
    return (
        files.lines().replace(list(null_tokens), None, list(SALES_FIELDS))
        if null_tokens
        else files.lines()
    )
