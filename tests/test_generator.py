"""Tests that synthetic sales follow the expected distributions and do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.samples import make_df, collect_sorted_rows
from tillhouse.functions.numbers import PRICE_BANDS
from tillhouse.operators.cursors import calendar_days
from tillhouse.periods import DateRange
from tillhouse.queries import expressions, generated
from tillhouse.queries.datasets import read_table
from tillhouse.sources.generator import generate_sales

STORES = [("1", "Quay"), ("2", "Yard"), ("2", "Yard")]
CATALOGUE = [
    ("Tea", "Chai", "Masala Lg"),
    ("Coffee", "Filter", "House Sm"),
    ("Coffee", "Filter", "House Rg"),
]


def generate(spark, lines_per_day: int, seed: int = 0, stores: list[tuple] = STORES):
    return generate_sales(
        calendar_days(
            spark, DateRange.parse("2025-01-30", "2025-02-02"), "transaction_date"
        ),
        make_df(spark, stores, "store_id string, store_location string"),
        make_df(
            spark,
            CATALOGUE,
            "product_category string, product_type string, product_detail string",
        ),
        lines_per_day,
        seed,
    )


def test_days_spanning_multiple_blocks_follow_expected_distributions(spark):
    sales_pdf = generate(spark, 12_000).toPandas().sort_values("row_seq")
    assert list(sales_pdf.transaction_id) == [
        str(number) for number in range(1, len(sales_pdf) + 1)
    ]
    assert sales_pdf.transaction_date.is_monotonic_increasing
    assert (
        sales_pdf.transaction_date.value_counts().between(6_000, 24_000).tolist()
        == [True] * 4
    )

    def get_proportions(column: str) -> dict:
        return pytest.approx(
            sales_pdf[column].value_counts(normalize=True).to_dict(), abs=0.02
        )

    assert get_proportions("store_location") == {"Quay": 0.5, "Yard": 0.5}
    assert get_proportions("transaction_qty") == dict.fromkeys("123", 1 / 3)
    assert get_proportions("product_detail") == {
        "Masala Lg": 0.5,
        "House Sm": 0.25,
        "House Rg": 0.25,
    }
    assert set(sales_pdf.product_id.astype(int)) == set(range(1, 101))
    for detail, prices in sales_pdf.unit_price.map(Decimal).groupby(
        sales_pdf.product_detail
    ):
        assert (prices.min(), prices.max()) == PRICE_BANDS[detail[-2:]]


def test_output_depends_on_seed_but_not_partitioning(spark, setting):
    baseline = collect_sorted_rows(generate(spark, 20))
    assert collect_sorted_rows(generate(spark, 20, seed=1)) != baseline
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_rows(generate(spark, 20)) == baseline


def test_empty_store_list_raises(spark):
    with pytest.raises(ValueError, match="store_id"):
        generate(spark, 20, stores=[])


def test_cleaning_and_loading_preserve_all_generated_rows(spark, awkward_dir):
    expected_df = generated.generate_sales(spark, awkward_dir).selectExpr(
        "concat(transaction_id, '_', replace(transaction_date, '-'))",
        "CAST(unit_price AS decimal(9, 2)) * 15",
    )
    loaded_df = generated.backfill_generated(spark, awkward_dir).dropna(
        subset=["transaction_time", "transaction_qty"]
    )
    assert (
        collect_sorted_rows(loaded_df, "transaction_id", "unit_price")
        == collect_sorted_rows(expected_df)
        != []
    )


def test_random_values_for_existing_transactions_are_within_bounds(spark, awkward_dir):
    transaction_count = read_table(spark, awkward_dir, "sales_data").count()
    in_range = "drawn_time < '24' AND drawn_qty BETWEEN 1 AND 3 AND drawn_product_id BETWEEN 1 AND 100"
    assert (
        expressions.seeded_draws(spark, awkward_dir).where(in_range).count()
        == transaction_count
    )
    prices = collect_sorted_rows(
        expressions.size_tier_price(spark, awkward_dir), "size_tier", "drawn_price"
    )
    assert [
        PRICE_BANDS[tier][0] <= price <= PRICE_BANDS[tier][1] for tier, price in prices
    ] == [True] * transaction_count
