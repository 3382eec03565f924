"""Dimension table operations: extract members, assign surrogate keys and look them up."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.columns import conform_columns
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.merging import find_new_rows
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import SALE_ORDER


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table's keys and attributes.

    Attributes:
        id: Surrogate key column, which has the same name in the dimension and fact tables.
        natural_key: Sales columns that identify a member, compared with null-safe equality.
        carried: Attribute columns copied from one of the member's sales rows.
        derived: Function that builds the columns computed from the natural key.
        bounded: Whether cardinality is bounded, as for dates or times of day. A bounded dimension is
            broadcast without a size check, and its new members are assigned ids in natural key order.
    """

    name: str
    schema: StructType
    id: str
    natural_key: tuple[str, ...]
    carried: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = dict
    bounded: bool = False

    def describe(self, members_df: DataFrame) -> DataFrame:
        """Add derived columns to members that already have ids and conform them to the dimension schema."""
        return conform_columns(members_df.withColumns(self.derived()), self.schema)


def distinct_members(
    df: DataFrame,
    natural_key: Sequence[str],
    order: Sequence[str] = SALE_ORDER,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per natural key, with its `first_row` by `order` and that row's `attributes`."""
    members_df = df.groupBy(*natural_key).agg(
        F.min(struct(*order, *attributes)).alias("first_row")
    )
    return members_df.withColumns({name: col("first_row")[name] for name in attributes})


def sorted_dense_keys(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the distinct values of `columns`, numbered from 0 in ascending order."""
    return number_rows(df.select(*columns).distinct(), columns, id_column, start=0)


def get_max_id(table: DataFrame, column: str) -> int:
    """Return the maximum id in `column`, or 0 if the table is empty."""
    return (table.select(column).orderBy(desc(column)).first() or [0])[0]


def get_next_id(
    dim_df: DataFrame, dimension: Dimension, max_reserved_id: int | None = None
) -> int:
    """Return the next id above both the maximum existing id and `max_reserved_id`."""
    max_id = get_max_id(dim_df, dimension.id)
    return 1 + (max_id if max_reserved_id is None else max(max_id, max_reserved_id))


def assign_member_ids(
    df: DataFrame,
    dimension: Dimension,
    first_id: int,
    order: Sequence[str] = SALE_ORDER,
    few: bool = False,
) -> DataFrame:
    """Build dimension rows for the distinct members in `df`, with surrogate keys starting at `first_id`.

    Set `few` for input known to be small: ids are then assigned in one task, avoiding a distributed sort.
    """
    key = dimension.natural_key
    df = df.repartition(1) if few else df
    if dimension.bounded:
        members_df = df.select(*key).distinct()
        member_order = key
    else:
        members_df = distinct_members(df, key, order, dimension.carried)
        member_order = ["first_row"]
    if not few:
        return dimension.describe(
            number_rows(members_df, member_order, dimension.id, first_id)
        )
    sorted_df = members_df.coalesce(1).sortWithinPartitions(*member_order)
    return dimension.describe(
        sorted_df.withColumn(dimension.id, monotonically_increasing_id() + first_id)
    )


def find_new_members(
    df: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = SALE_ORDER,
) -> DataFrame:
    """Return the dimension rows to append for members of `df` that are missing from `dim_df`.

    Ids continue after the existing maximum, in order of first appearance. Finding each member's first row
    requires a sort, so existing members are filtered out beforehand.
    """
    key = dimension.natural_key
    unmatched_df = lookup(
        df,
        dim_df.select(*key).distinct(),
        key,
        "left_anti",
        small=dimension.bounded or None,
    )
    return assign_member_ids(
        unmatched_df, dimension, get_next_id(dim_df, dimension), order
    )


def upsert_members(
    df: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = SALE_ORDER,
) -> DataFrame:
    """Return the dimension upserted with each member's latest attributes from `df` (SCD Type 1).

    Existing members keep their ids and new members get the next available ones. `change_kind` marks
    each row as 'inserted', 'updated' or 'unchanged'.
    """
    key = dimension.natural_key
    attributes = dimension.carried
    members_df = checkpoint_rows(
        df.groupBy(*key).agg(
            F.min(struct(*order)).alias("first_row"),
            max_by(struct(*attributes), struct(*order)).alias("latest"),
        )
    )
    latest = col("latest")
    has_changed = latest.isNotNull() & ~latest.eqNullSafe(struct(*attributes))
    existing_df = lookup(dim_df, members_df.drop("first_row"), key).withColumns(
        {
            "change_kind": when(has_changed, "updated").otherwise("unchanged"),
            **{
                name: when(has_changed, latest[name]).otherwise(col(name))
                for name in attributes
            },
        }
    )
    new_members_df = find_new_rows(members_df, dim_df, key).withColumns(
        {name: latest[name] for name in attributes}
    )
    with_id_df = number_rows(
        new_members_df,
        ["first_row"],
        dimension.id,
        get_max_id(dim_df, dimension.id) + 1,
    )
    inserted_df = dimension.describe(with_id_df).withColumn(
        "change_kind", lit("inserted")
    )
    return existing_df.drop("latest").unionByName(inserted_df)


def build_key_map(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to its surrogate key, using the lowest one for duplicate members."""
    return dim_df.groupBy(*dimension.natural_key).agg(
        F.min(dimension.id).alias(dimension.id)
    )


def attach_id(df: DataFrame, dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add each row's surrogate key (null if unmatched), replacing any source column of the same name."""
    use_broadcast = dimension.bounded or fits_broadcast(
        dim_df.select(*dimension.natural_key, dimension.id)
    )
    key_map_df = build_key_map(
        dim_df.coalesce(1) if use_broadcast else dim_df, dimension
    )
    return lookup(
        df.drop(dimension.id), key_map_df, dimension.natural_key, small=use_broadcast
    )


def fill_missing_ids(
    df: DataFrame, new_members_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Fill the surrogate keys that `attach_id` left null, using members added since that lookup."""
    key_map_df = new_members_df.select(
        *dimension.natural_key, col(dimension.id).alias("_added_id")
    )
    joined_df = lookup(
        df, key_map_df, dimension.natural_key, small=dimension.bounded or None
    )
    return joined_df.withColumn(dimension.id, coalesce(dimension.id, "_added_id")).drop(
        "_added_id"
    )


def attach_attributes(
    fact_df: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    *columns: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join dimension `columns` onto the facts by surrogate key. An 'inner' join drops unmatched facts."""
    return lookup(fact_df, dim_df.select(dimension.id, *columns), [dimension.id], how)


def find_duplicate_member_ids(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the ids of duplicate members, each paired with the member's lowest id as `kept_id`."""
    canonical_ids_df = build_key_map(dim_df, dimension).withColumnRenamed(
        dimension.id, "kept_id"
    )
    joined_df = lookup(dim_df, canonical_ids_df, dimension.natural_key)
    return joined_df.filter(col(dimension.id) != col("kept_id")).select(
        dimension.id, "kept_id"
    )


def source_id_crosswalk(
    df: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = SALE_ORDER,
) -> DataFrame:
    """Map source system ids to surrogate keys, returning `source_id`, `star_id` and `member_count`.

    A reused source id maps to the member of its most recently introduced version, where a version is
    a distinct combination of the natural key and the `carried` attributes.
    """
    key = dimension.natural_key
    source_df = df.withColumnRenamed(dimension.id, "source_id")
    versions_df = distinct_members(
        source_df, ["source_id", *key, *dimension.carried], order
    )
    members_df = versions_df.groupBy("source_id", *key).agg(
        F.max("first_row").alias("appeared")
    )
    latest_members_df = members_df.groupBy("source_id").agg(
        max_by(struct(*key), "appeared").alias("member"),
        count("*").alias("member_count"),
    )
    resolved_df = attach_id(
        latest_members_df.select("source_id", "member.*", "member_count"),
        dim_df,
        dimension,
    )
    return resolved_df.select(
        "source_id", col(dimension.id).alias("star_id"), "member_count"
    )
