"""Range-partition documents by `doc_id`, computing the boundaries from the id column alone.

Spark's built-in range partitioning would read or compute every text a second time for sampling, and would
choose different boundaries on each action.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    spark_partition_id,
    split,
    when,
)


class IdRanges(NamedTuple):
    """Ascending id ranges, each defined by its inclusive upper bound."""

    tops: list[int]

    @classmethod
    def of(cls, docs_df: DataFrame, docs_per_range: int = 200_000) -> IdRanges:
        """Build roughly equal-sized ranges: one per shuffle partition, or more if they would exceed `docs_per_range`."""
        ids_df = docs_df.select(col("doc_id").cast("long")).dropna()
        n_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = ids_df.repartitionByRange(
            max(n_partitions, math.ceil(ids_df.count() / docs_per_range)), "doc_id"
        )
        return cls(
            sorted(
                max_id
                for _, max_id in partitioned_df.groupBy(spark_partition_id())
                .max("doc_id")
                .collect()
            )
            or [0]
        )

    def top(self, range_idx: Column) -> Column:
        """Return the inclusive upper bound of a range."""
        return get(
            split(lit(",".join(map(str, self.tops))), ",").cast("array<long>"),
            range_idx,
        )

    def number(self, doc_id: Column) -> Column:
        """Find the zero-based range index of `doc_id` by binary search. Null ids map to the first range."""
        steps = lit(
            [1 << exponent for exponent in reversed(range(len(self.tops).bit_length()))]
        )
        return aggregate(
            steps,
            lit(0),
            lambda idx, step: when(
                self.top(idx + step - 1) < doc_id, idx + step
            ).otherwise(idx),
        )
