"""Test the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.samples import sale, make_sales_df
from tillhouse.queries import (
    cleaning,
    dimensions,
    quality,
    relational,
    reports,
    snapshots,
)
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE, get_matching_rows


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_avoids_shuffle_and_parses_dates_once(plan_of):
    plan = plan_of(cleaning.clean_sales)
    assert not re.search(r"\bExchange|Python", plan)
    assert plan.count("(?!0000)") == 1
    assert "received_at" not in plan


def test_deduplication_uses_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of(relational.dedupe_keep_last)
    assert "partial_max_by" in plan and "Window" not in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (relational.filter_date_range, "transaction_date"),
        (relational.filter_calendar_days, "received_at"),
    ],
)
def test_date_filters_are_pushed_down(plan_of, query, column):
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({column}.*LessThan", plan_of(query)
    )


def test_anti_join_reads_only_fact_ids_and_skips_broadcast_above_threshold(
    plan_of, setting
):
    setting("spark.tillhouse.broadcastBytes", 1000)
    plan = plan_of(relational.anti_join_new_rows)
    assert (
        "ReadSchema: struct<transaction_id:string>" in plan and "Broadcast" not in plan
    )


def test_key_lookup_prunes_partitions_to_batch_dates(spark, target):
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    table.append(make_sales_df(spark, sale(1, "2025-01-01"), sale(1, "2025-02-01")))
    files = get_matching_rows(
        table, make_sales_df(spark, sale(2, "2025-02-01"))
    ).inputFiles()
    assert files and all("part=2025-02-01" in file for file in files)


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(reports.top_products_per_store)
    )


@pytest.mark.parametrize(
    "query",
    [
        dimensions.first_seen_keys,
        snapshots.snapshot_dim_time,
        quality.line_number_gaps,
        reports.product_revenue_pareto,
        reports.receipt_kpis,
        reports.sales_kpi_rollup,
    ],
)
def test_plan_avoids_single_partition_nested_loop_joins_and_python_udfs(plan_of, query):
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_of(query))
