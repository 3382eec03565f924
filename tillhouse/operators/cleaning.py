"""Parse and clean raw point-of-sale (POS) lines into typed sales rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import ISO_FORMAT, POS_DATE_FORMATS, coerce_date
from tillhouse.functions.ids import composite_id, normalize_id
from tillhouse.functions.numbers import (
    EXCHANGE_RATE,
    convert_currency,
    parse_price,
    parse_quantity,
)
from tillhouse.functions.text import empty_to_null, concat_matching_names
from tillhouse.functions.times import (
    coerce_time,
    to_timestamp_ntz,
    normalize_time,
    seconds_of_day,
)
from tillhouse.operators.columns import (
    to_json_record,
    require_columns,
    with_columns_evaluated_once,
)
from tillhouse.operators.filters import REJECT_REASONS, ValidationResult
from tillhouse.operators.joins import lookup
from tillhouse.operators.merging import (
    ARRIVAL_ORDER,
    arrival_order,
    keep_first,
    keep_last,
)
from tillhouse.operators.sieves import Transform, deduplicate_with_bloom_filter
from tillhouse.periods import ANY_DATE, DateRange
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS, SALES_FIELDS

# Default mapping from POS location names to reporting names; can be overridden per load.
LOCATION_NAMES = {
    "Hell's Kitchen": "East Campus",
    "Astoria": "West Campus",
    "Lower Manhattan": "Main Campus",
}


@dataclass(frozen=True)
class CleaningRules:
    """Settings for parsing and converting raw fields.

    Attributes:
        locations: Mapping of old to new names, or a DataFrame of `raw_location` and `mapped_location`.
        rate: Exchange rate that POS prices are multiplied by.
        date_formats: Date formats to try, in order.
        flexible_times: Whether to accept time formats other than H:m:s, such as '7:05 pm'.
    """

    locations: Mapping[str, str] | DataFrame = field(
        default_factory=LOCATION_NAMES.copy
    )
    rate: Decimal = EXCHANGE_RATE
    date_formats: Sequence[str] = (ISO_FORMAT,)
    flexible_times: bool = False

    def day(self) -> Column:
        """Parse `transaction_date`, returning null if it is invalid."""
        return coerce_date(col("transaction_date"), self.date_formats)

    def time(self) -> Column:
        """Normalize `transaction_time` to HH:mm:ss, returning null if it is invalid."""
        parse_time = coerce_time if self.flexible_times else normalize_time
        return parse_time(col("transaction_time"))


DEFAULT_RULES = CleaningRules()


def remap_values(
    df: DataFrame, column: str, mapping: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Replace exact matches in `column` in a single pass, leaving unmapped values unchanged.

    `mapping` is a dict-like object, or a two-column DataFrame of unique old values and their replacements.
    """
    if not isinstance(mapping, DataFrame):
        return df.replace(dict(mapping), subset=[column]) if mapping else df
    joined_df = lookup(df, mapping.toDF(column, "_new_name"), [column])
    return joined_df.withColumn(column, coalesce("_new_name", column)).drop("_new_name")


def _parse_raw_lines(
    raw_df: DataFrame, period: DateRange, rules: CleaningRules, keep: Sequence[str]
) -> DataFrame:
    """Parse the lines that fall within `period` or have no valid date.

    Lines without a transaction id get rejection `reasons` and a JSON `record` of all their raw fields.
    """
    require_columns(raw_df, ["transaction_date"])
    missing_columns = {
        name: lit(None).cast("string")
        for name in SALES_FIELDS
        if name not in raw_df.columns
    }
    sale_date = col("_day")
    source_id = col("_number")
    with_date_df = with_columns_evaluated_once(
        raw_df.withColumns(missing_columns), {"_day": rules.day()}
    ).filter(sale_date.isNull() | period.contains(sale_date))
    with_id_df = with_columns_evaluated_once(
        with_date_df, {"_number": normalize_id(col("transaction_id"))}
    )
    sales_columns = {
        "transaction_id": composite_id(source_id, sale_date),
        "transaction_date": sale_date,
        "transaction_time": rules.time(),
        "transaction_qty": parse_quantity(col("transaction_qty")),
        "store_id": normalize_id(col("store_id")),
        "store_location": empty_to_null(col("store_location")),
        "product_id": normalize_id(col("product_id")),
        "unit_price": convert_currency(parse_price(col("unit_price")), rules.rate),
        **{name: empty_to_null(col(name)) for name in PRODUCT_TEXT_COLUMNS},
    }
    is_missing_key = source_id.isNull() | sale_date.isNull()
    reasons = concat_matching_names(
        {
            REJECT_REASONS["transaction_id"]: source_id.isNull(),
            REJECT_REASONS["transaction_date"]: sale_date.isNull(),
        }
    )
    if "fault" in raw_df.columns:
        reasons = coalesce("fault", reasons)
    parsed_df = with_id_df.select(
        *(name for name in keep if name in raw_df.columns),
        *(value.alias(name) for name, value in sales_columns.items()),
        when(is_missing_key, reasons).alias("reasons"),
        when(is_missing_key, to_json_record(raw_df.columns)).alias("record"),
    )
    location_mapping = rules.locations
    if isinstance(location_mapping, DataFrame):
        location_mapping = location_mapping.select("raw_location", "mapped_location")
    return remap_values(parsed_df, "store_location", location_mapping)


def clean_sales(
    raw_df: DataFrame,
    period: DateRange = ANY_DATE,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Parse the lines in `period`, make their ids unique across days, remap locations and convert prices.

    Lines without a valid date are dropped; other unparseable fields become null. Missing sales columns
    are added and extra ones dropped, except those in `keep`. Duplicates are retained. This is not
    idempotent: a second pass would convert the prices again.
    """
    parsed_df = _parse_raw_lines(raw_df, period, rules, keep)
    return parsed_df.filter(col("transaction_date").isNotNull()).drop(
        "reasons", "record"
    )


def get_keyed_sales(
    raw_df: DataFrame,
    period: DateRange = ANY_DATE,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the cleaned lines that have a transaction id and can be loaded into a keyed target."""
    return split_unkeyed(_parse_raw_lines(raw_df, period, rules, ARRIVAL_ORDER)).passed


def get_latest_sales(
    raw_df: DataFrame,
    period: DateRange = ANY_DATE,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest cleaned line per transaction in `period`, so corrections replace earlier lines."""
    return keep_last(get_keyed_sales(raw_df, period, rules)).drop(*ARRIVAL_ORDER)


def deduplicate_lines(
    raw_df: DataFrame,
    period: DateRange = ANY_DATE,
    rules: CleaningRules = DEFAULT_RULES,
    first_wins: bool = False,
    store: Transform | None = None,
) -> DataFrame:
    """Clean and deduplicate lines by transaction id, retaining the lines that have no id.

    Returning both lets a load scan its source only once; use `split_unkeyed` to separate them.
    If `store` is given (e.g. `scratch_store`), the result is computed eagerly and only duplicates are shuffled.
    """
    # `record` is set only on lines without an id, which stops them collapsing into one null-key group.
    key = ["transaction_id", "record"]
    order = arrival_order(raw_df)
    parsed_df = _parse_raw_lines(raw_df, period, rules, order)
    deduplicate = partial(keep_first if first_wins else keep_last, key=key, order=order)
    return (
        deduplicate(parsed_df)
        if store is None
        else deduplicate_with_bloom_filter(parsed_df, key, deduplicate, store)
    )


def split_unkeyed(df: DataFrame) -> ValidationResult:
    """Split the output of `deduplicate_lines` into transactions and rejects (`reasons` and `record`)."""
    has_key = col("transaction_id").isNotNull()
    return ValidationResult(
        df.filter(has_key).drop("reasons", "record"),
        df.filter(~has_key).select("reasons", "record"),
    )


def quarantine(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> ValidationResult:
    """Separate valid lines from those that cannot be loaded as facts. Both keep their raw values."""
    parsed_columns = {
        "transaction_id": normalize_id(col("transaction_id")),
        "transaction_date": rules.day(),
        "transaction_time": rules.time(),
        "transaction_qty": parse_quantity(col("transaction_qty")),
    }
    reasons = concat_matching_names(
        {REJECT_REASONS[name]: value.isNull() for name, value in parsed_columns.items()}
    )
    validated_df = with_columns_evaluated_once(raw_df, {"reasons": reasons})
    is_valid = col("reasons") == ""
    return ValidationResult(
        validated_df.filter(is_valid).drop("reasons"), validated_df.filter(~is_valid)
    )


def to_operational_schema(sales_df: DataFrame, traced: bool = False) -> DataFrame:
    """Convert sales to the operational table's schema, with the time in seconds since midnight.

    If `traced` is set, the arrival order columns are also retained.
    """
    converted_df = sales_df.withColumn(
        "transaction_time", seconds_of_day(col("transaction_time"))
    )
    return converted_df.select(
        *SALES_FIELDS, *(arrival_order(sales_df) if traced else ())
    )


def with_sale_timestamp(
    raw_df: DataFrame, date_formats: Sequence[str] = POS_DATE_FORMATS
) -> DataFrame:
    """Add `sale_date`, `sale_time` and `sold_at`, parsed from any supported POS date and time format."""
    rules = CleaningRules(date_formats=date_formats, flexible_times=True)
    parsed_df = raw_df.withColumns(
        {"sale_date": rules.day(), "sale_time": rules.time()}
    )
    return parsed_df.withColumn(
        "sold_at", to_timestamp_ntz(col("sale_date"), seconds_of_day(col("sale_time")))
    )
