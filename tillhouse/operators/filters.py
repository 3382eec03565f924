"""Date range filters and required-column validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from tillhouse.functions.text import concat_matching_names
from tillhouse.periods import DateRange, date_literal

# Columns required to build a fact row, mapped to the reject reason reported when they are null.
REJECT_REASONS = {
    "transaction_id": "bad_id",
    "transaction_date": "bad_date",
    "transaction_time": "bad_time",
    "transaction_qty": "bad_quantity",
}


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Each input row is in exactly one DataFrame; `rejected` has a `reasons` column."""

    passed: DataFrame
    rejected: DataFrame


def filter_date_range(
    df: DataFrame, period: DateRange, column: str = "transaction_date"
) -> DataFrame:
    """Return rows dated within `period`, dropping rows with a null date."""
    return df.filter(period.contains(col(column)))


def exclude_date_range(
    df: DataFrame, period: DateRange, column: str = "transaction_date"
) -> DataFrame:
    """Return rows dated outside `period` or with a null date (the complement of `filter_date_range`)."""
    return df.filter(col(column).isNull() | ~period.contains(col(column)))


def filter_calendar_days(df: DataFrame, period: DateRange, column: str) -> DataFrame:
    """Return rows whose timestamp falls within `period`, including the whole of the last day.

    The bounds are cast instead of the column to allow predicate pushdown.
    """
    data_type = df.schema[column].dataType
    start_inclusive = date_literal(period.start).cast(data_type)
    end_exclusive = date_add(date_literal(period.end), 1).cast(data_type)
    return df.filter((col(column) >= start_inclusive) & (col(column) < end_exclusive))


def drop_invalid_rows(
    df: DataFrame, reject_reasons: Mapping[str, str] = REJECT_REASONS
) -> ValidationResult:
    """Reject rows with a null in any required column. `reject_reasons` maps those columns to reasons."""
    is_valid = reduce(and_, (col(name).isNotNull() for name in reject_reasons))
    reasons = concat_matching_names(
        {reason: col(name).isNull() for name, reason in reject_reasons.items()}
    )
    return ValidationResult(
        df.filter(is_valid), df.filter(~is_valid).withColumn("reasons", reasons)
    )
