"""Validate uploaded files before they overwrite the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from tillhouse.functions.dates import exact_date, strict_date
from tillhouse.functions.times import exact_time, strict_time
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import (
    LONG,
    TIMESTAMP_NTZ,
    REQUIRED_UPLOAD_COLUMNS,
    TEXT,
    build_schema,
)

UPLOAD_KEY = ("object_name", "uploaded_at")
UPLOAD_CHECKS = build_schema(
    object_name=TEXT,
    uploaded_at=TIMESTAMP_NTZ,
    column_name=TEXT,
    row_count=LONG,
    null_rows=LONG,
    malformed_rows=LONG,
    upload_ok=BooleanType(),
)

_STRICT_PARSERS = {"transaction_date": exact_date, "transaction_time": exact_time}


def _column_check(column_name: str, is_record: Column) -> Column:
    value = col(column_name)
    parser = _STRICT_PARSERS.get(column_name)
    is_malformed = (
        lit(False) if parser is None else value.isNotNull() & parser(value).isNull()
    )
    return struct(
        lit(column_name).alias("column_name"),
        count_if(is_record).alias("row_count"),
        count_if(is_record & value.isNull()).alias("null_rows"),
        count_if(is_malformed).alias("malformed_rows"),
    )


def check_uploads(df: DataFrame, upload_key: Sequence[str] = UPLOAD_KEY) -> DataFrame:
    """Count null and malformed values per upload and required column; `upload_ok` marks uploads with neither."""
    is_record = col("is_record") if "is_record" in df.columns else lit(True)
    column_checks = array(
        *(_column_check(name, is_record) for name in REQUIRED_UPLOAD_COLUMNS)
    )
    checks = df.groupBy(*upload_key).agg(column_checks.alias("checks"))
    is_valid = forall(
        "checks", lambda check: check.null_rows + check.malformed_rows == 0
    )
    return checks.select(*upload_key, inline("checks"), is_valid.alias("upload_ok"))


def parse_datetimes_or_null(df: DataFrame) -> DataFrame:
    """Parse dates and times strictly, setting malformed values to null, and add `upload_fault` to every row.

    `upload_fault` is the smallest malformed value in the row's upload, or null if there is none.
    Any malformed value would cause `parse_datetimes_or_fail` to fail.
    """
    parsed_columns = {
        name: parser(col(name)) for name, parser in _STRICT_PARSERS.items()
    }
    malformed_value = least(
        *(when(parsed.isNull(), col(name)) for name, parsed in parsed_columns.items())
    )
    upload_errors = checkpoint_rows(
        df.groupBy(*UPLOAD_KEY).agg(F.min(malformed_value).alias("upload_fault"))
    )
    return lookup(df.withColumns(parsed_columns), upload_errors, UPLOAD_KEY)


def parse_datetimes_or_fail(df: DataFrame) -> DataFrame:
    """Parse dates and times strictly. A malformed value fails the job instead of becoming null."""
    date_col = col("transaction_date")
    time_col = col("transaction_time")
    return df.withColumns(
        {
            "transaction_date": strict_date(date_col),
            "transaction_time": strict_time(time_col),
        }
    )
