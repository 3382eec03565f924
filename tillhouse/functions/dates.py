"""Column expressions for parsing and formatting dates and extracting date parts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    lit,
    lower,
    quarter,
    raise_error,
    regexp_extract,
    substring,
    trim,
    trunc,
    when,
    year,
)

ISO_FORMAT = "yyyy-MM-dd"
POS_DATE_FORMATS = (ISO_FORMAT, "yyyy/MM/dd", "MM/dd/yyyy")
EXPORT_DATE_FORMATS = (
    *POS_DATE_FORMATS,
    "M/d/yy",
    "d MMM yyyy",
    "d-MMM-yy",
    "MMMM d, yyyy",
)

_MONTHS = "january february march april may june july august september october november december".split()

# Spark's date parsers also accept signs, longer years and year zero; these patterns reject them.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": f"(?i:{'|'.join(_MONTHS)})",
    "MMM": f"(?i:{'|'.join(month[:3] for month in _MONTHS)})",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def _split_format(date_format: str) -> list[str]:
    tokens = re.findall("|".join([*_FIELD_PATTERNS, "."]), date_format)
    if sorted(
        token[0] if token in _FIELD_PATTERNS else "?"
        for token in tokens
        if token.isalpha()
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"{date_format!r} must have a year, a month and a day, written as {', '.join(_FIELD_PATTERNS)}"
        )
    return tokens


def _format_to_regex(date_format: str) -> str:
    """Convert a date format to a regex with one capture group per field."""
    return "".join(
        f"({_FIELD_PATTERNS[token]})" if token.isalpha() else re.escape(token)
        for token in _split_format(date_format)
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern = rf"^{_format_to_regex(date_format)}(?:[ T]|\z)"
    if date_format == ISO_FORMAT:
        return when(text.rlike(pattern), substring(text, 1, 10).try_cast("date"))
    parts = {}
    for group, field in enumerate(filter(str.isalpha, _split_format(date_format)), 1):
        field_value = regexp_extract(text, pattern, group)
        if field.startswith("MMM"):
            field_value = array_position(
                lit([month[:3] for month in _MONTHS]),
                lower(substring(field_value, 1, 3)),
            )
        parts[field[0]] = (
            concat(lit("20"), field_value) if field == "yy" else field_value
        )
    return when(
        text.rlike(pattern),
        concat_ws("-", parts["y"], parts["M"], parts["d"]).try_cast("date"),
    )


def coerce_date(value: Column, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse a date with the first format that succeeds, or return null.

    Leading and trailing spaces are ignored, as is any suffix starting with a space or T. Month
    names are English and case-insensitive. Two-digit years map to 2000-2099.
    """
    text = trim(value.cast("string"))
    return coalesce(*(_parse_with_format(text, date_format) for date_format in formats))


def exact_date(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, or return null."""
    return when(
        text.rlike(rf"^{_format_to_regex(ISO_FORMAT)}\z"), text.try_cast("date")
    )


def strict_date(text: Column) -> Column:
    """Parse like `exact_date`, but fail the job on a malformed date. Nulls pass through."""
    parse_error = raise_error(concat(lit("not a yyyy-MM-dd date: "), text))
    return coalesce(exact_date(text), when(text.isNotNull(), parse_error))


def format_date(date_col: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return F.date_format(date_col, ISO_FORMAT)


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name of a date."""
    return F.date_format(date_col, "EEEE")


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes: day, month, year and weekday."""
    return {
        "day": dayofmonth(date_col),
        "month": F.month(date_col),
        "year": year(date_col),
        "weekday": weekday_name(date_col),
    }


def month_quarter(date_col: Column) -> dict[str, Column]:
    """Return the full English month name and the quarter of a date."""
    return {"month_name": F.date_format(date_col, "MMMM"), "quarter": quarter(date_col)}


def smart_date_key(date_col: Column) -> Column:
    """Encode a date as a yyyyMMdd integer key, which needs no dimension lookup."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)
