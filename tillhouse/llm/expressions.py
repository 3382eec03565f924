"""Helpers for writing algorithms as Spark array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it on each use inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using `combine`.

    The stride doubles on each pass, giving O(n log n) work instead of the O(n^2) of appending to an accumulator.
    """

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, apply_pass
        )

    return let(values, scan)
