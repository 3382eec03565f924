"""Helpers for candidate searches in which many near-duplicates may share one hot key.

A first, linear pass merges most of them into one equivalence class. Edges within a class are redundant, so the second
pass, which makes the search exact, never compares two members of a key's largest class (its core).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from tillhouse.operators.joins import lookup
from tillhouse.storage import written


def with_class_id(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add `class_id`: the `root` of each row's `node`, or the node itself if it is not in `roots_df`."""
    return (
        lookup(df, roots_df, ["node"])
        .withColumn("class_id", coalesce("root", "node"))
        .drop("root")
    )


def filter_multi_class_keys(
    df: DataFrame, roots_df: DataFrame, output_dir: str
) -> DataFrame:
    """Keep the (`key`, `node`) rows whose key spans multiple classes, adding `class_id` and an `in_core` flag.

    The result is materialized under `output_dir`, so it is cheap to reuse.
    """
    labeled_df = written(with_class_id(df, roots_df), f"{output_dir}/classed")
    class_sizes_df = labeled_df.groupBy("key", "class_id").count()
    cores_df = class_sizes_df.groupBy("key").agg(
        F.max(struct("count", "class_id")).alias("core"), count("*").alias("classes")
    )
    cores_df = written(
        cores_df.filter("classes > 1").selectExpr("key", "core.class_id AS core"),
        f"{output_dir}/cores",
    )
    flagged_df = lookup(labeled_df, cores_df, ["key"], "inner").withColumn(
        "in_core", expr("class_id = core")
    )
    return written(flagged_df.drop("core"), f"{output_dir}/contested")
