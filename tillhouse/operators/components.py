"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

Path lengths shrink geometrically, the edge count never grows, and adjacency lists are never collected,
so the algorithm scales to both long chains and high-degree nodes.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least

from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.runtime import checkpoint_rows
from tillhouse.storage import scratch_folder, written


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    return lookup(
        edges, _min_neighbours(edges, "low"), ["low"], small=small
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup(
        edges, _min_neighbours(edges, "high"), ["high"], small=small
    ).selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )


def component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Roots, including isolated nodes, are omitted. Each iteration is written to a table because a checkpoint
    would retain Spark's size estimate, which every self-join squares until query planning stalls.
    """
    oriented_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    with scratch_folder(pairs_df.sparkSession) as temp_dir:
        edges = written(
            oriented_df.filter("high != low").distinct(), f"{temp_dir}/links"
        )
        use_broadcast, unchanged_steps = fits_broadcast(edges), 0
        for iteration, step in enumerate(cycle([_large_star, _small_star])):
            updated_df = (
                step(edges, use_broadcast)
                .groupBy("high", "low")
                .agg(bool_or("moved").alias("moved"))
            )
            observation = Observation()
            edges = written(
                updated_df.observe(observation, count_if("moved").alias("moved")),
                f"{temp_dir}/{iteration}",
            )
            unchanged_steps = 0 if observation.get["moved"] else unchanged_steps + 1
            if unchanged_steps == 2:
                break
        return checkpoint_rows(edges.selectExpr("high AS node", "low AS root"))
