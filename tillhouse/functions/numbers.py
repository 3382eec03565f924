"""Column expressions for quantities, prices and their aggregates. Monetary values use decimal types."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    lit,
    substring_index,
    trim,
    try_divide,
    when,
)

from tillhouse.schemas import MONEY, MONEY_TOTAL

# Units of the reporting currency per unit of the POS currency.
EXCHANGE_RATE = Decimal(15)

# Minimum and maximum POS price per cup size. Sizes are matched in this order.
DEFAULT_SIZE_TIER = "other"
PRICE_BANDS = {
    "Sm": (Decimal("2.00"), Decimal("3.00")),
    "Rg": (Decimal("2.50"), Decimal("4.00")),
    "Lg": (Decimal("3.00"), Decimal("5.00")),
    DEFAULT_SIZE_TIER: (Decimal("2.00"), Decimal("5.00")),
}

_MEASURE_DIGITS = 6


def _is_number(text: Column, max_digits: int) -> Column:
    return text.rlike(rf"^-?[0-9]{{1,{max_digits}}}(?:\.[0-9]{{1,6}})?\z")


def parse_integer(value: Column, max_digits: int) -> Column:
    """Parse and truncate a plain decimal number with up to `max_digits` integer digits, or return null."""
    text = trim(value.cast("string"))
    return when(
        _is_number(text, max_digits), substring_index(text, ".", 1).try_cast("long")
    )


def parse_quantity(value: Column) -> Column:
    """Parse a quantity as an integer, or return null."""
    return parse_integer(value, _MEASURE_DIGITS).cast("int")


def parse_price(value: Column) -> Column:
    """Parse a POS price without rounding, or return null."""
    text = trim(value.cast("string"))
    return when(_is_number(text, _MEASURE_DIGITS), text.try_cast("decimal(12,6)"))


def convert_currency(price: Column, rate: Decimal = EXCHANGE_RATE) -> Column:
    """Convert a decimal price to the reporting currency, rounding half-even to cents."""
    return bround(price * lit(Decimal(str(rate))), 2).cast(MONEY)


def line_total(
    quantity_col: str = "transaction_qty", price_col: str = "unit_price"
) -> Column:
    """Return quantity times price as the `MONEY` storage type, or null if either is null."""
    return line_value(quantity_col, price_col).cast(MONEY)


def line_value(
    quantity_col: str = "transaction_qty", price_col: str = "unit_price"
) -> Column:
    """Return quantity times price in a type wide enough to avoid overflow."""
    return col(quantity_col) * col(price_col)


def cast_measures(quantity: Column, amount: Column) -> dict[str, Column]:
    """Cast quantity to int and amount to double for consumers without decimal support."""
    return {
        "transaction_qty": quantity.cast("int"),
        "total_amount": amount.cast("double"),
    }


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sales_aggregates(amount: Column | str) -> list[Column]:
    """Return the `line_count`, `units` and `revenue` aggregates shared by most reports."""
    return [
        count("*").alias("line_count"),
        coalesce(F.sum("transaction_qty"), lit(0)).alias("units"),
        sum_money(amount).alias("revenue"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def size_tier(detail: Column) -> Column:
    """Return the first `PRICE_BANDS` cup size contained in the product detail, or `DEFAULT_SIZE_TIER`."""
    size_matches = [
        when(detail.contains(size), size)
        for size in PRICE_BANDS
        if size != DEFAULT_SIZE_TIER
    ]
    return coalesce(*size_matches, lit(DEFAULT_SIZE_TIER))


def price_band(tier: Column, rate: Decimal = Decimal(1)) -> tuple[Column, Column]:
    """Return the minimum and maximum price for a size tier, converted at `rate`."""
    min_prices = [
        when(tier == size, low * rate) for size, (low, _) in PRICE_BANDS.items()
    ]
    max_prices = [
        when(tier == size, high * rate) for size, (_, high) in PRICE_BANDS.items()
    ]
    return coalesce(*min_prices), coalesce(*max_prices)
