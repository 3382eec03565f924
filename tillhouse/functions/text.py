"""Column expressions for strings and delimited lines."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def empty_to_null(value: Column) -> Column:
    """Cast to string and replace empty strings with null."""
    text = value.cast("string")
    return when(text != "", text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line on each delimiter outside double quotes, preserving the quotes.

    Unlike `from_csv`, this needs no schema and exposes the line's actual field count.
    """
    escaped_delimiter = re.escape(delimiter)
    field_pattern = lit(
        f'("{_QUOTED_TEXT_PATTERN}"|[^{escaped_delimiter}]*+){escaped_delimiter}'
    )
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(delimiter)), field_pattern, 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, escaped_delimiter)
    )


def has_unclosed_quote(line: Column, delimiter: str) -> Column:
    """Check whether a line ends inside a quoted field. Only a double quote at the start of a field opens one."""
    escaped_delimiter = re.escape(delimiter)
    return line.rlike(
        rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{escaped_delimiter}]*+{escaped_delimiter})*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
