"""Test model accuracy on held-out data, and check fuzzy matching and basket mining against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.brute_force import edit_distance
from tests.samples import sort_rows, collect_sorted_rows, sale, make_sales_df
from tests.sql_check import assert_matches_sql, connect
from tillhouse.models.categories import classify_new_products
from tillhouse.models.forecast import forecast_demand
from tillhouse.models.store_clusters import cluster_stores
from tillhouse.periods import DateRange
from tillhouse.queries import estimates, quality
from tillhouse.queries.datasets import read_table
from tillhouse.queries.shared_sql import WRAPPED_SECONDS
from tillhouse.reports.baskets import find_frequent_itemsets, compute_pair_affinity

FORECAST_GRID_SQL = """
WITH counted AS (
    SELECT store_id, transaction_date AS sale_date, transaction_qty FROM sales_data
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_qty IS NOT NULL),
training AS (FROM counted WHERE sale_date < DATE '2025-01-18'),
stores AS (
    SELECT store_id, sum(transaction_qty) / (SELECT count(DISTINCT sale_date) FROM training) AS baseline_units
    FROM training GROUP BY store_id),
days AS (SELECT DISTINCT sale_date FROM counted WHERE sale_date BETWEEN DATE '2025-01-18' AND DATE '2025-01-31')
SELECT store_id, sale_date, coalesce(sum(transaction_qty), 0)::BIGINT AS actual_units, baseline_units
FROM (FROM stores, days) LEFT JOIN counted USING (store_id, sale_date) GROUP BY ALL
"""

UNSEEN_DETAILS_SQL = """
WITH pairs AS (
    SELECT product_detail, product_category, count(product_category) AS lines,
           count(product_category) FILTER (transaction_date < DATE '2024-12-01') AS training_lines
    FROM sales_data WHERE product_detail IS NOT NULL GROUP BY ALL)
SELECT product_detail, first(product_category ORDER BY lines DESC, product_category) AS known_category
FROM pairs GROUP BY product_detail HAVING sum(training_lines) = 0
"""


def test_forecast_covers_every_store_and_trading_day(spark, any_dir):
    forecast_df = estimates.store_demand_forecast(spark, any_dir)
    assert_matches_sql(forecast_df.drop("forecast_units"), FORECAST_GRID_SQL, any_dir)
    assert all(
        0 <= units < math.inf
        for (units,) in collect_sorted_rows(forecast_df, "forecast_units")
    )


@pytest.mark.parametrize(("size", "limit"), [("sf0.01", 1.05), ("sf0.1", 0.85)])
def test_forecast_outperforms_daily_mean_baseline(spark, data_root, size, limit):
    forecast_pdf = estimates.store_demand_forecast(
        spark, f"{data_root}/{size}"
    ).toPandas()

    def compute_relative_mse(pdf) -> float:
        squared_errors = (
            pdf[["forecast_units", "baseline_units"]]
            .sub(pdf.actual_units, axis=0)
            .pow(2)
            .sum()
        )
        return squared_errors.forecast_units / squared_errors.baseline_units

    assert compute_relative_mse(forecast_pdf) <= limit
    assert (
        compute_relative_mse(forecast_pdf.groupby("sale_date").sum(numeric_only=True))
        <= 0.75
    )


def test_forecast_has_no_target_leakage(spark, sample_dir):
    sales_df = read_table(spark, sample_dir, "sales_data")
    horizon = DateRange.parse("2025-01-18", "2025-01-31")
    inflated_qty = expr(
        "transaction_qty * if(transaction_date >= DATE '2025-01-18', 100, 1)"
    )
    original_forecast, perturbed_forecast = (
        [row[-1] for row in collect_sorted_rows(forecast_demand(df, horizon))]
        for df in (sales_df, sales_df.withColumn("transaction_qty", inflated_qty))
    )
    assert original_forecast == pytest.approx(perturbed_forecast)


def test_classifier_predicts_category_for_every_unseen_product(spark, any_dir):
    predictions_df = estimates.product_category_classifier(spark, any_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_category"), UNSEEN_DETAILS_SQL, any_dir
    )
    assert predictions_df.where("predicted_category IS NULL").count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_classifier_meets_accuracy_threshold_on_unseen_products(spark, data_root, size):
    predictions_df = estimates.product_category_classifier(spark, f"{data_root}/{size}")
    assert (
        predictions_df.selectExpr(
            "avg(int(known_category = predicted_category))"
        ).first()[0]
        >= 0.9
    )


def test_classifier_handles_long_modifier_lists_and_falls_back_to_prior(spark):
    training = {
        "Plain Scone": "Bakery",
        "Fruit Scone": "Bakery",
        "Green Tea / no lid": "Tea",
    }
    unseen = {
        "Oat  scone" + " / no lid" * 300: "Bakery",
        "GREN TEA": "Tea",
        "#123": "Bakery",
        "": "Bakery",
    }
    rows = [
        sale(1, "2024-01-01", product_detail=name, product_category=category)
        for name, category in training.items()
    ]
    sales_df = make_sales_df(
        spark, *rows, *(sale(1, "2025-01-01", product_detail=name) for name in unseen)
    )
    for cutoff, expected in (
        (date(2025, 1, 1), unseen),
        (date(2024, 1, 1), dict.fromkeys(training | unseen)),
    ):
        assert (
            dict(
                collect_sorted_rows(
                    classify_new_products(sales_df, cutoff),
                    "product_detail",
                    "predicted_category",
                )
            )
            == expected
        )


def test_clusters_are_compact_and_assign_stores_to_nearest_centroid(spark, any_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    counts_sql = f"""SELECT store_id, {WRAPPED_SECONDS} // 3600, count(*) FROM sales_data
                 WHERE store_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY ALL"""
    for store, hour, line_count in connect(any_dir).execute(counts_sql).fetchall():
        hourly_counts[store][hour] = line_count
    stores, line_counts, clusters, distances = zip(
        *collect_sorted_rows(estimates.store_profile_clusters(spark, any_dir))
    )
    assert dict(zip(stores, line_counts)) == {
        store: sum(counts)
        for store, counts in hourly_counts.items()
        if sum(counts) >= 20
    }
    assert set(clusters) == {0, 1, 2, 3}

    profiles = np.array(
        [hourly_counts[store] / sum(hourly_counts[store]) for store in stores]
    )
    centroids = np.array(
        [profiles[np.array(clusters) == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(len(stores)), clusters])
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (
        np.square(distances).sum()
        <= 0.7 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_clusters_are_independent_of_input_partitioning(spark, sample_dir, setting):
    sales_df = read_table(spark, sample_dir, "sales_data")
    expected = collect_sorted_rows(cluster_stores(sales_df), "store_id", "cluster_no")
    setting("spark.sql.adaptive.enabled", "false")
    assert (
        collect_sorted_rows(
            cluster_stores(sales_df.repartition(5)), "store_id", "cluster_no"
        )
        == expected
    )


@pytest.mark.parametrize("kinds", [1, 4])
def test_cluster_count_matches_distinct_profile_count(spark, kinds):
    late_line_counts = [0] * 60 + [1, 2, 50][: kinds - 1]
    rows = [
        sale(
            1,
            "2025-01-01",
            store_id=str(store),
            transaction_time=3600 * (i < late_count),
        )
        for store, late_count in enumerate(late_line_counts)
        for i in range(50)
    ]
    assignments = collect_sorted_rows(
        cluster_stores(make_sales_df(spark, *rows)), "cluster_no", "centre_distance"
    )
    assert set(assignments) == {(cluster, 0.0) for cluster in range(kinds)}


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"])
def test_name_variants_match_nearest_product_by_edit_distance(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    run_sql = connect(data_dir).execute
    products = run_sql(
        "SELECT product_id, product_detail FROM dim_product WHERE product_detail IS NOT NULL"
    ).fetchall()
    unmatched = run_sql(
        """SELECT product_detail, count(*) FROM sales_data ANTI JOIN dim_product USING (product_detail)
           WHERE product_detail IS NOT NULL GROUP BY ALL"""
    )
    expected = []
    for detail, line_count in unmatched.fetchall():
        candidates = [
            (edit_distance(detail.lower(), name.lower(), 2), product_id, name)
            for product_id, name in products
        ]
        distance, product_id, name = min(
            (match for match in candidates if match[0] is not None),
            default=(None, None, None),
        )
        expected.append((detail, line_count, product_id, name, distance))
    assert collect_sorted_rows(
        quality.product_name_variants(spark, data_dir)
    ) == sort_rows(expected)


@pytest.fixture
def baskets() -> list[list[str]]:
    """Return many small baskets, a few large ones, and three with the same six products."""
    rng = random.Random(6)
    products = [f"product {number}" for number in range(30)]
    sizes = [*rng.choices([1, 2, 3], k=150), 9, 9, 12, 14, 14]
    return [sorted(rng.sample(products, size)) for size in sizes] + [products[:6]] * 3


def baskets_to_sales(spark, baskets: list[list[str]]):
    rows = [
        sale(
            1,
            "2025-01-01",
            transaction_time=second + day * 86400,
            product_detail=product,
        )
        for second, basket in enumerate(baskets)
        for day, product in enumerate([*basket, basket[0]])
    ]
    return make_sales_df(spark, *rows)


@pytest.mark.parametrize("min_receipts", [1, 3])
def test_pair_counts_are_exact_when_large_baskets_are_split_into_blocks(
    spark, baskets, nothing_is_small, min_receipts
):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pairs_df = compute_pair_affinity(
        baskets_to_sales(spark, baskets), min_receipts, block_size=4
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_receipts
    )
    assert (
        collect_sorted_rows(pairs_df, "product_a", "product_b", "pair_receipts")
        == expected
    )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    itemsets = (
        itemset
        for basket in baskets
        for size in range(1, 15)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), len(itemset), count)
        for itemset, count in Counter(itemsets).items()
        if count >= 3
    )
    assert max(size for _, size, _ in expected) > 3
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(
                baskets_to_sales(spark, baskets), 1, Fraction(3, len(baskets))
            )
        )
        == expected
    )
