"""Seeded random values derived from row data, deterministic across repartitioning and retries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.functions.numbers import price_band, size_tier
from tillhouse.functions.times import SECONDS_PER_DAY, duration_to_time
from tillhouse.schemas import MONEY


@dataclass(frozen=True)
class RowRandom:
    """Generates uniform random values by hashing the `key` columns. Each `name` gives an independent draw."""

    seed: int
    key: tuple[str, ...]

    def between(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        row_hash = xxhash64(lit(self.seed).cast("long"), lit(name), *self.key)
        return pmod(row_hash, lit(high - low + 1)) + low

    def time(self, name: str) -> Column:
        """Return a random time of day as HH:mm:ss."""
        return duration_to_time(self.between(name, 0, SECONDS_PER_DAY - 1))

    def price(self, name: str, detail: Column) -> Column:
        """Return a random POS price, to the cent, within the price band for the product's cup size."""
        min_cents, max_cents = (
            (bound * 100).cast("int") for bound in price_band(size_tier(detail))
        )
        return (self.between(name, min_cents, max_cents).cast(MONEY) / 100).cast(MONEY)
