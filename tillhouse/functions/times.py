"""Column expressions for times of day, represented as HH:mm:ss strings or seconds since midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    pmod,
    raise_error,
    regexp_extract,
    substring,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DayTimeIntervalType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

SECONDS_PER_DAY = 86400

_HOUR = "(?:[01]?[0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5]?[0-9]"
_PADDED_TIME = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_HMS_TIME = rf"^{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}\z"
_24_HOUR_TIME = rf"^{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.[0-9]+)?)?\z"
_12_HOUR_TIME = (
    rf"^(?:0?[1-9]|1[0-2]):{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})? [AaPp][Mm]\z"
)


def _format_time(hour: Column, minute: Column, second: Column) -> Column:
    hh, mm, ss = (lpad(part.cast("string"), 2, "0") for part in (hour, minute, second))
    return concat(hh, lit(":"), mm, lit(":"), ss)


def _split_time_fields(text: Column) -> list[Column]:
    """Extract the raw hour, minute and second strings; the second is empty if omitted."""
    return [
        regexp_extract(text, "^([0-9]+):([0-9]+):?([0-9]*)", group)
        for group in (1, 2, 3)
    ]


def exact_time(text: Column) -> Column:
    """Return the string if it is a valid time in exactly HH:mm:ss format, otherwise null."""
    return when(text.rlike(_PADDED_TIME), text)


def strict_time(text: Column) -> Column:
    """Validate like `exact_time`, but fail the job on a malformed time. Nulls pass through."""
    parse_error = raise_error(concat(lit("not an HH:mm:ss time: "), text))
    return coalesce(exact_time(text), when(text.isNotNull(), parse_error))


def normalize_time(value: Column) -> Column:
    """Zero-pad an H:m:s time to HH:mm:ss, or return null. Leading and trailing spaces are ignored."""
    text = trim(value)
    return when(text.rlike(_PADDED_TIME), text).when(
        text.rlike(_HMS_TIME), _format_time(*_split_time_fields(text))
    )


def coerce_time(value: Column) -> Column:
    """Parse like `normalize_time`, but also accept missing seconds, fractional seconds and AM/PM."""
    text = trim(value)
    hour, minute, second = _split_time_fields(text)
    hour_of_day = hour.try_cast("int") % 12 + when(text.rlike("[Pp]"), 12).otherwise(0)
    return (
        when(text.rlike(_PADDED_TIME), text)
        .when(text.rlike(_24_HOUR_TIME), _format_time(hour, minute, second))
        .when(text.rlike(_12_HOUR_TIME), _format_time(hour_of_day, minute, second))
    )


def wrap_duration(seconds: Column) -> Column:
    """Wrap seconds since midnight into the range 0-86399, so that -1 becomes 86399."""
    return pmod(seconds, lit(SECONDS_PER_DAY)).cast("int")


def duration_hour(seconds: Column) -> Column:
    """Convert seconds since midnight to the hour of day (0-23)."""
    return (wrap_duration(seconds) / 3600).cast("int")


def duration_to_time(seconds: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss, wrapping at 24 hours."""
    wrapped_seconds = wrap_duration(seconds)
    return _format_time(
        duration_hour(seconds),
        (wrapped_seconds % 3600 / 60).cast("int"),
        wrapped_seconds % 60,
    )


def time_of_day(value: Column, data_type: DataType) -> Column:
    """Convert a source time column (interval, numeric seconds, timestamp or string) to HH:mm:ss."""
    if isinstance(data_type, DayTimeIntervalType):
        return duration_to_time(value.cast("interval second").cast("long"))
    if isinstance(data_type, NumericType):
        return duration_to_time(value)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return _format_time(F.hour(value), F.minute(value), F.second(value))
    return coerce_time(value.cast("string"))


def cast_time(time_col: Column, data_type: DataType) -> Column:
    """Convert an HH:mm:ss time to the target column's data type. The inverse of `time_of_day`."""
    if isinstance(data_type, NumericType):
        return seconds_of_day(time_col)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return concat(lit("1970-01-01 "), time_col).cast(data_type)
    return time_col


def time_parts(time_col: Column) -> dict[str, Column]:
    """Extract the hour, minute and second from an HH:mm:ss time."""
    start_positions = {"hour": 1, "minute": 4, "second": 7}
    return {
        name: substring(time_col, start, 2).cast("int")
        for name, start in start_positions.items()
    }


def seconds_of_day(time_col: Column) -> Column:
    """Convert an HH:mm:ss time to seconds since midnight."""
    parts = time_parts(time_col)
    return parts["hour"] * 3600 + parts["minute"] * 60 + parts["second"]


def smart_time_key(time_col: Column) -> Column:
    """Encode an HH:mm:ss time as an HHmmss integer key, which needs no dimension lookup."""
    parts = time_parts(time_col)
    return parts["hour"] * 10000 + parts["minute"] * 100 + parts["second"]


def to_timestamp_ntz(date_col: Column, seconds: Column) -> Column:
    """Build a timestamp without time zone by adding `seconds` to midnight on `date_col`."""
    return date_col.cast("timestamp_ntz") + seconds.cast("interval second")
