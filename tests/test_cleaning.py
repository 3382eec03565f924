"""Tests for raw record cleaning and schema enforcement."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.samples import (
    make_df,
    make_raw_line,
    lines,
    collect_sorted_rows,
    write_export,
)
from tillhouse.operators.cleaning import (
    CleaningRules,
    clean_sales,
    get_latest_sales,
    quarantine,
    remap_values,
    deduplicate_lines,
    split_unkeyed,
)
from tillhouse.operators.columns import enforce_schema
from tillhouse.operators.ordering import sort_chronological
from tillhouse.periods import DateRange
from tillhouse.schemas import DIM_STORE, SALES_FIELDS
from tillhouse.sources.raw_files import read_raw_export


def test_cleans_sample_export_with_default_rules(spark, tmp_path):
    cleaned_df = get_latest_sales(
        read_raw_export(spark, write_export(tmp_path)),
        DateRange.parse("2025-01-01", "2025-01-04"),
    )
    columns = [
        "transaction_id",
        "transaction_time",
        "transaction_qty",
        "store_id",
        "store_location",
        "unit_price",
    ]
    assert [
        tuple(row) for row in sort_chronological(cleaned_df).select(*columns).collect()
    ] == [
        ("1_20250101", "07:06:11", 2, "5", "Main Campus", Decimal("45.00")),
        ("2_20250101", "07:09:00", 3, "3", "West Campus", Decimal("46.50")),
        ("1_20250102", "07:06:11", 1, "8", "East Campus", Decimal("48.75")),
        ("3_20250102", None, 1, "8", "East Campus", Decimal("37.50")),
        ("6_20250104", "00:00:00", 1, "9", "Harbour", Decimal("30.00")),
        ("5_20250104", "23:59:59", 2, "9", "Harbour", Decimal("60.00")),
    ]


def test_all_cleaning_rules_are_configurable(spark):
    raw_df = lines(
        spark, make_raw_line(1, "1", "02.01.2025", transaction_time="7:05 pm")
    )
    rules = CleaningRules(
        {"Harbour": "Port"}, Decimal("1.1"), ["dd.MM.yyyy"], flexible_times=True
    )
    columns = ["transaction_id", "transaction_time", "store_location", "unit_price"]
    assert collect_sorted_rows(clean_sales(raw_df, rules=rules), *columns) == [
        ("1_20250102", "19:05:00", "Port", Decimal("3.30"))
    ]


def test_adds_missing_columns_and_drops_unknown_columns(spark):
    raw_df = make_df(
        spark,
        [(date(2025, 1, 1), 7, "x")],
        "transaction_date date, transaction_id int, `till.note` string",
    )
    cleaned_df = clean_sales(raw_df)
    assert cleaned_df.columns == list(SALES_FIELDS)
    assert collect_sorted_rows(cleaned_df) == [
        ("7_20250101", date(2025, 1, 1), *[None] * 9)
    ]


def test_rejects_input_without_date_column(spark):
    with pytest.raises(ValueError, match="transaction_date"):
        clean_sales(
            lines(spark, make_raw_line(1, "1", "2025-01-01")).drop("transaction_date")
        )


@pytest.mark.parametrize("as_table", [False, True])
def test_remap_values_does_not_chain_mappings(spark, as_table):
    mapping = {"a": "b", "b": "c"}
    mapping = (
        make_df(spark, mapping.items(), "old string, new string")
        if as_table
        else mapping
    )
    locations_df = make_df(
        spark, enumerate(["a", "b", "A", None]), "place int, name string"
    )
    assert collect_sorted_rows(remap_values(locations_df, "name", mapping)) == [
        (0, "b"),
        (1, "c"),
        (2, "A"),
        (3, None),
    ]


@pytest.mark.parametrize(("first_wins", "quantity"), [(False, None), (True, 1)])
def test_deduplication_keeps_one_whole_row_per_id_and_all_unkeyed_rows(
    spark, first_wins, quantity
):
    raw_df = lines(
        spark,
        make_raw_line(9, "7.0", "2025-01-01", transaction_qty=None),
        make_raw_line(2, "7", "2025-01-01"),
        make_raw_line(3, "VOID", "2025-01-01"),
        make_raw_line(4, "VOID", "2025-01-01"),
        make_raw_line(5, None, "soon"),
        make_raw_line(6, "VOID", "2030-01-01"),
    )
    january = DateRange.parse("2025-01-01", "2025-01-31")
    keyed_df, unkeyed_df = split_unkeyed(
        deduplicate_lines(raw_df, january, first_wins=first_wins)
    )
    assert collect_sorted_rows(keyed_df, "transaction_id", "transaction_qty") == [
        ("7_20250101", quantity)
    ]
    reject_reasons = {
        json.loads(record)["row_seq"]: reasons
        for reasons, record in unkeyed_df.collect()
    }
    assert reject_reasons == {3: "bad_id", 4: "bad_id", 5: "bad_id,bad_date"}


def test_quarantines_invalid_rows_and_leaves_valid_rows_unchanged(spark):
    raw_df = lines(
        spark,
        make_raw_line(1, " 7.0", "2025-01-01T08:00"),
        make_raw_line(2, "7", "", transaction_qty="two"),
    )
    valid_df, quarantined_df = quarantine(raw_df)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        raw_df.filter("row_seq = 1")
    )
    assert collect_sorted_rows(quarantined_df, "row_seq", "reasons") == [
        (2, "bad_date,bad_quantity")
    ]


def test_null_in_required_column_fails_job(spark):
    stores_df = make_df(
        spark, [("1", None), (None, "Quay")], "store_id string, store_location string"
    )
    assert collect_sorted_rows(
        enforce_schema(stores_df.filter("store_id = 1"), DIM_STORE)
    ) == [(1, None)]
    with pytest.raises(SparkRuntimeException, match="required column store_id"):
        enforce_schema(stores_df, DIM_STORE).collect()
    with pytest.raises(ValueError, match="store_id"):
        enforce_schema(stores_df.drop("store_id"), DIM_STORE)
