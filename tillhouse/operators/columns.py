"""Validate DataFrame columns and conform them to an expected schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    inline_outer,
    raise_error,
    struct,
    to_json,
)
from pyspark.sql.types import StructType


def _quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that special characters from file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*(name.strip() for name in df.columns))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `ValueError` if any of `columns` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"the input lacks the column(s) {', '.join(missing)}; it has {df.columns}"
        )
    return df


def conform_columns(
    df: DataFrame, schema: StructType, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the columns of `schema` by name, filling missing ones with null.

    Other columns are dropped, except those named in `keep`, which come first.
    """
    input_columns = set(df.columns)
    select_exprs = [_quote_identifier(name) for name in keep if name in input_columns]
    for field in schema:
        source_expr = (
            _quote_identifier(field.name) if field.name in input_columns else "NULL"
        )
        select_exprs.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        )
    return df.selectExpr(*select_exprs)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema`, failing at execution time if a non-nullable column contains a null."""
    null_checks = {
        field.name: coalesce(
            field.name, raise_error(f"null in the required column {field.name}")
        )
        for field in schema
        if not field.nullable
    }
    return conform_columns(require_columns(df, null_checks), schema).withColumns(
        null_checks
    )


def to_json_record(columns: Iterable[str]) -> Column:
    """Serialize `columns` as one JSON object per row, including null fields."""
    return to_json(
        struct(*map(_quote_identifier, columns)), {"ignoreNullFields": "false"}
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_columns(spark.range(0).select().limit(0), schema)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. Filters on a
    generator's output cannot be pushed below it, so the values are passed through a single-row generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = [
        _quote_identifier(name) for name in df.columns if name not in columns
    ]
    output_columns = [
        _quote_identifier(name) for name in dict.fromkeys([*df.columns, *columns])
    ]
    return df.select(*passthrough_columns, inline_outer(array(values))).select(
        *output_columns
    )
