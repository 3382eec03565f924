"""Tests for distributed operators (skewed joins, global ordering, graphs) against brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import count_if, desc, expr, spark_partition_id

from tests.brute_force import edit_distance
from tests.samples import make_df, sort_rows, collect_sorted_rows
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import BROADCAST_SETTING, fits_broadcast, lookup
from tillhouse.operators.near_matches import find_near_matches
from tillhouse.operators.ordering import exact_median, number_rows, running_totals
from tillhouse.runtime import checkpoint_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_both_lookup_strategies_are_null_safe_and_preserve_duplicates(
    spark, how, small
):
    keys = [("a", None)] * 5 + [(None, None), ("", ""), (None, "a"), ("b", "b")]
    values_by_key = {("a", None): 1, (None, None): 2, ("b", "b"): 3, ("unused", ""): 4}
    expected = {
        "left": [(*key, values_by_key.get(key)) for key in keys],
        "inner": [(*key, values_by_key[key]) for key in keys if key in values_by_key],
        "left_semi": [key for key in keys if key in values_by_key],
        "left_anti": [key for key in keys if key not in values_by_key],
    }
    lookup_df = make_df(
        spark,
        [(*key, value) for key, value in values_by_key.items()],
        "x string, y string, value int",
    )
    joined_df = lookup(
        make_df(spark, keys, "x string, y string"), lookup_df, ["x", "y"], how, small
    )
    assert collect_sorted_rows(joined_df) == sort_rows(expected[how])


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(
    spark, nothing_is_small
):
    skewed_df = spark.range(90_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0L, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        spark.range(90_000).selectExpr("id AS key", "id + 1 AS value"),
        ["key"],
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(expr("value = key + 1")))
        .collect()
    )
    assert sum(match_count for _, match_count in partition_counts) == 90_000
    assert max(match_count for _, match_count in partition_counts) < 10_000


def test_chained_non_broadcast_lookups_distribute_hot_key_without_extra_scans(
    spark, nothing_is_small
):
    df = spark.range(90_000, numPartitions=10).selectExpr(
        "id AS line", "if(id % 3 = 0, 0L, id) AS key"
    )
    for name in ("a", "b", "c"):
        df = lookup(
            df,
            spark.range(90_001).selectExpr("id AS key", f"id + 1 AS {name}"),
            ["key"],
        )
    partition_counts = dict(
        df.groupBy(spark_partition_id())
        .agg(count_if(expr("a + b + c = 3 * key + 3")))
        .collect()
    )
    assert (
        sum(partition_counts.values()) == 90_000
        and max(partition_counts.values()) < 1.3 * 90_000 / 8
    )
    assert (
        df._jdf.queryExecution().optimizedPlan().treeString().count("Range (0, 90000")
        == 2
    )


def test_broadcast_size_check_accounts_for_string_length(spark, setting):
    setting(BROADCAST_SETTING, 10_000)
    assert fits_broadcast(spark.range(100).selectExpr("string(id) AS text"))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 100) AS text")
    )


def test_broadcast_size_check_accounts_for_exploded_rows(spark, setting):
    setting(BROADCAST_SETTING, 10_000)
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 1000)) AS number")
    assert not fits_broadcast(exploded_df) and not fits_broadcast(
        checkpoint_rows(exploded_df)
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = [None, *random.Random(1).sample(range(-500, 10**6), 999)]
    numbered_df = number_rows(
        make_df(spark, zip(values), "value int").repartition(5),
        ["value"],
        "number",
        start=7,
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, row_number)
        for row_number, (value,) in enumerate(sort_rows(zip(values)), 7)
    ]
    assert number_rows(numbered_df.limit(0), ["value"], "again").count() == 0


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [
        Decimal(cents) / 100
        for cents in random.Random(2).choices(range(-900, 1000), k=400)
    ]
    df = make_df(spark, enumerate(amounts), "place int, amount decimal(18,2)")
    totals = collect_sorted_rows(
        running_totals(df, [desc("place")], so_far="amount"), "place", "so_far"
    )
    assert [total for _, total in reversed(totals)] == list(
        accumulate(reversed(amounts))
    )


def test_medians_are_exact_for_groups_that_span_partitions(spark):
    rng = random.Random(3)
    groups = {
        "hot": rng.choices(range(300), k=1000),
        "split evenly": [*range(100), *range(900, 1000)],
        "one value": [5] * 9,
        "pair": [1, 2],
        None: [-4, 0, 9],
    }
    value_counts = [
        (group, value, count)
        for group, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_median(
        make_df(spark, value_counts, "g string, value int, n long"),
        ["g"],
        "value",
        "n",
        "median",
    )
    assert dict(medians_df.collect()) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [str(number) for number in random.Random(4).sample(range(10**6), 10_100)]
    chain = nodes[:10_000]
    star = nodes[10_000:-4]
    cycle = nodes[-4:-1]
    isolated = nodes[-1]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
        (isolated, isolated),
    ]
    expected = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }
    assert collect_sorted_rows(
        component_roots(make_df(spark, edges, "a string, b string"))
    ) == sorted(expected.items())


def mutate(rng: random.Random, text: str) -> str:
    """Apply up to three random character insertions, deletions or substitutions."""
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "1", "🎁"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [1, 2])
def test_finds_all_near_matches_among_highly_similar_strings(spark, max_edits):
    rng = random.Random(5)
    short_texts = {"".join(rng.choices("ab🎁", k=rng.randrange(7))) for _ in range(40)}
    similar_texts = {
        f"House Rg / no lid #{rng.randrange(1000, 9999)}" for _ in range(120)
    }
    reference_texts = sorted(short_texts | similar_texts | {""})
    probes = sorted({mutate(rng, text) for text in reference_texts})
    distances = (
        (probe, text, edit_distance(probe, text, max_edits))
        for probe in probes
        for text in reference_texts
    )
    matches_df = find_near_matches(
        *(
            make_df(spark, zip([*texts, None]), "text string")
            for texts in (probes, reference_texts)
        ),
        max_edits,
    )
    matches_df = matches_df.distinct()
    assert collect_sorted_rows(matches_df) == [
        match for match in distances if match[2] is not None
    ]
