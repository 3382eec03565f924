"""Column expressions for POS IDs and for composite transaction IDs, which are unique across days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lpad,
    substring,
    substring_index,
    when,
)

from tillhouse.functions.dates import exact_date, smart_date_key
from tillhouse.functions.numbers import parse_integer

_ID_DIGITS = 18


def normalize_id(value: Column) -> Column:
    """Normalize an ID to an integer string ('008' and '8.0' both become '8'), or null if invalid."""
    return parse_integer(value, _ID_DIGITS).cast("string")


def composite_id(line_number: Column, date_col: Column) -> Column:
    """Build `<line number>_<yyyyMMdd>`, since POS line numbers reset daily. Return null if either part is null."""
    return concat(
        line_number, lit("_"), lpad(smart_date_key(date_col).cast("string"), 8, "0")
    )


def extract_id_date_string(transaction_id: Column) -> Column:
    """Return a composite ID's date suffix as a yyyy-MM-dd string, or null. Avoids the cost of date parsing."""
    has_date_suffix = substring(transaction_id, -9, 9).rlike(
        "^_[0-9]{4}[01][0-9][0-3][0-9]"
    )
    year, month, day = (
        substring(transaction_id, *pos_and_len)
        for pos_and_len in ((-8, 4), (-4, 2), (-2, 2))
    )
    return when(has_date_suffix, concat_ws("-", year, month, day))


def id_day(transaction_id: Column) -> Column:
    """Parse a composite ID's date suffix, or return null if it is missing or not a valid date."""
    return exact_date(extract_id_date_string(transaction_id))


def id_line_number(transaction_id: Column) -> Column:
    """Extract the unsigned line number prefix of a composite ID, or return null for any other ID."""
    is_well_formed = transaction_id.rlike(rf"^[0-9]{{1,{_ID_DIGITS}}}_[0-9]{{8}}\z")
    return when(
        is_well_formed, substring_index(transaction_id, "_", 1).try_cast("long")
    )
