"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import concat, lit

from tests.samples import collect_sorted_rows
from tests.sql_check import connect
from tillhouse.quality import id_filter, sketches
from tillhouse.queries import estimates
from tillhouse.queries.shared_sql import MONTH_START, RAW_DATE, RAW_ID, WRAPPED_SECONDS


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the last column an error of 5% or 2, whichever is larger."""
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert sorted(map(repr, exact_counts)) == sorted(
        repr(row[:-1]) for row in estimated
    )
    assert all(
        abs(row[-1] - exact_counts[row[:-1]]) <= max(2, 0.05 * exact_counts[row[:-1]])
        for row in estimated
    )


def test_approx_distinct_transactions_are_within_tolerance(spark, any_dir):
    exact = connect(any_dir).execute(
        f"""SELECT {MONTH_START} AS month_start, count(*), count(DISTINCT id)
            FROM (SELECT {RAW_ID} AS id, {RAW_DATE} AS transaction_date FROM pos_export)
            WHERE id IS NOT NULL GROUP BY ROLLUP (month_start)"""
    )
    assert_counts_are_close(
        collect_sorted_rows(estimates.approx_distinct_transactions(spark, any_dir)),
        exact.fetchall(),
    )


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    raw_df = spark.range(300_000).selectExpr(
        "string(id) AS transaction_id", "'2025-01-01' AS transaction_date"
    )
    duplicated_df = raw_df.union(raw_df.filter("transaction_id LIKE '%7'")).repartition(
        5
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            sketches.estimate_distinct_transactions(df), "approx_transactions"
        )
        for df in (raw_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert baseline[0][0] == pytest.approx(300_000, rel=0.03)


def test_approx_receipt_counts_are_within_tolerance(spark, any_dir):
    exact = connect(any_dir).execute(
        f"""SELECT {MONTH_START} AS month_start, product_category, count(*),
                   count(DISTINCT (store_id, transaction_date, {WRAPPED_SECONDS}))
            FROM sales_data WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
             AND transaction_time IS NOT NULL AND product_category IS NOT NULL
            GROUP BY CUBE (month_start, product_category)"""
    )
    assert_counts_are_close(
        collect_sorted_rows(estimates.approx_receipts_rollup(spark, any_dir)),
        exact.fetchall(),
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, any_dir):
    exact = connect(any_dir).execute(
        """SELECT product_category, list(total_amount ORDER BY total_amount)
           FROM fact_sales LEFT JOIN dim_product USING (product_id) WHERE total_amount IS NOT NULL GROUP BY ALL"""
    )
    amounts_by_category = dict(exact.fetchall())
    estimated = collect_sorted_rows(estimates.approx_amount_quantiles(spark, any_dir))
    assert (
        len({row[:2] for row in estimated})
        == len(estimated)
        == 3 * len(amounts_by_category)
    )
    for category, percentile, line_count, amount in estimated:
        amounts = amounts_by_category[category]
        target_rank = line_count * percentile / 100
        tolerance = 0.005 * line_count + 1
        assert line_count == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) + 1 - tolerance
            <= target_rank
            <= bisect_right(amounts, amount) + tolerance
        )


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, any_dir):
    exact = connect(any_dir).execute(
        "SELECT transaction_id, transaction_id IN (SELECT transaction_id FROM fact_sales) FROM sales_data"
    )
    results = collect_sorted_rows(estimates.approx_new_fact_screen(spark, any_dir))
    assert [row[:2] for row in results] == sorted(exact.fetchall())
    assert all(might_exist for _, exists, might_exist in results if exists)
    false_positive_flags = [
        might_exist for _, exists, might_exist in results if not exists
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_id_filter_uses_under_four_bytes_per_id(spark, tmp_path, target):
    facts_df = spark.range(200_000).select(
        concat("id", lit("_20250101")).alias("transaction_id")
    )
    id_filter.write_id_filter(facts_df, target)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * 200_000
    )
