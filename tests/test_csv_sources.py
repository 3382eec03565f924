"""Tests for reading raw exports and landing folders, using CSV files with synthetic data."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.samples import (
    SAMPLE_EXPORT,
    HEADER,
    collect_by_id,
    collect_sorted_rows,
    write_export,
)
from tillhouse.operators.cleaning import get_latest_sales
from tillhouse.schemas import DIM_STORE
from tillhouse.sources.csv_files import (
    positions_to_row_numbers,
    file_position,
    read_typed_csv,
)
from tillhouse.sources.landing import check_files
from tillhouse.sources.raw_files import read_raw_export, read_raw_files
from tillhouse.sources.text_files import read_text_files


@pytest.fixture
def split_files(setting) -> None:
    """Force Spark to read even small files as multiple input splits."""
    setting("spark.sql.files.maxPartitionBytes", 1024)
    setting("spark.sql.files.openCostInBytes", 1)


def test_deduplication_keeps_last_line_of_last_file_across_splits(
    spark, tmp_path, split_files
):
    for name, quantities in (("b.csv", range(500, 900)), ("a.csv", range(1000, 1600))):
        body = "".join(
            f"{quantity % 2};2025-01-01;;{quantity}\n" for quantity in quantities
        )
        write_export(tmp_path, f"{HEADER}\n{body}", name)
    latest_df = get_latest_sales(read_raw_export(spark, str(tmp_path)))
    assert collect_by_id(latest_df, "transaction_qty") == {
        "0_20250101": 898,
        "1_20250101": 899,
    }


def test_row_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, split_files
):
    for name, numbers in (("1.txt", range(1, 900)), ("2.txt", range(900, 1500))):
        write_export(tmp_path, "".join(f"{number}\n" for number in numbers), name)
    numbered_df = positions_to_row_numbers(
        spark.read.text(str(tmp_path)).withColumn("position", file_position()),
        "position",
    )
    assert collect_sorted_rows(numbered_df, "position", "value") == [
        (number, str(number)) for number in range(1, 1500)
    ]


def test_header_padding_delimiter_and_crlf_do_not_affect_parsed_rows(spark, tmp_path):
    variant = (
        SAMPLE_EXPORT.replace(HEADER, f" {HEADER.replace(';', ' ; ')} ")
        .replace(";", ",")
        .replace("\n", "\r\n")
    )
    baseline_df = read_raw_export(spark, write_export(tmp_path))
    variant_df = read_raw_export(
        spark, write_export(tmp_path, "\ufeff" + variant, "variant.csv"), delimiter=","
    )
    assert variant_df.columns == baseline_df.columns
    assert collect_sorted_rows(variant_df.drop("source_file")) == collect_sorted_rows(
        baseline_df.drop("source_file")
    )


def test_null_tokens_are_optional(spark, tmp_path):
    path = write_export(tmp_path, "transaction_date;store_location\n2025-01-01;NA\n")
    assert collect_sorted_rows(read_raw_export(spark, path), "store_location") == [
        ("NA",)
    ]
    assert collect_sorted_rows(
        read_raw_export(spark, path, null_tokens=["NA"]), "store_location"
    ) == [(None,)]


def test_raw_export_raises_on_missing_file_or_date_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw_export(spark, str(tmp_path / "nothing.csv"))
    with pytest.raises(ValueError, match="transaction_date"):
        read_raw_export(
            spark, write_export(tmp_path, "transaction_id;day\n1;2025-01-01\n")
        )


def test_typed_csv_resolves_columns_by_name_per_file(spark, tmp_path):
    write_export(tmp_path, 'note,store_location,store_id\nx, Quay ,7\ny,"Old\nYard",\n')
    write_export(tmp_path, "store_id,store_location\n8.0,Pier\n", "other.csv")
    assert collect_sorted_rows(read_typed_csv(spark, str(tmp_path), DIM_STORE)) == [
        (None, "Old\nYard"),
        (7, " Quay "),
        (8, "Pier"),
    ]


@pytest.mark.parametrize(
    ("row", "fault"),
    [("seven,Yard", "seven"), ("7,a,b", "overlong"), ('7,"a', "unclosed")],
)
def test_typed_csv_raises_on_malformed_record(spark, tmp_path, row, fault):
    with pytest.raises(SparkRuntimeException, match=f"export.csv, line 2: .*{fault}"):
        read_typed_csv(
            spark,
            write_export(tmp_path, f"store_id,store_location\n{row}\n"),
            DIM_STORE,
        ).collect()


def test_multiline_records_across_splits_match_python_csv_module(
    spark, tmp_path, split_files
):
    rng, expected = random.Random(0), []

    def make_random_field() -> str:
        parts = rng.choices(
            ["x", "é", ";", '"', "\n", "\n", "\r\n", "\\"],
            k=rng.choice([1, 1, 2, 3, 8]),
        )
        return "plain\n" * 500 if rng.random() < 0.005 else "".join(parts)

    for name in ("a.csv", "b.csv"):
        records, buffer = [
            [make_random_field() for _ in range(3)] for _ in range(400)
        ], io.StringIO()
        csv.writer(buffer, delimiter=";").writerows(
            [["transaction_date", "a\nnote", "store_id"], *records]
        )
        write_export(tmp_path, buffer.getvalue(), name)
        expected += [
            (name, number, "ok", first, last)
            for number, (first, _, last) in enumerate(records, 1)
        ]
    write_export(
        tmp_path,
        '\ntransaction_date;store_id\n5" cup;1\n1;2;3\n\n4\n"cut\n' + "5;6\n" * 900,
        "c.csv",
    )
    expected += [
        ("c.csv", 1, "ok", '5" cup', "1"),
        ("c.csv", 2, "overlong", None, None),
    ]
    expected += [("c.csv", 3, "short", "4", None), ("c.csv", 4, "unclosed", None, None)]
    actual_df = read_raw_files(spark, str(tmp_path)).numbered_records()
    assert (
        collect_sorted_rows(
            actual_df,
            "file_name",
            "record_no",
            "status",
            "transaction_date",
            "store_id",
        )
        == expected
    )


def test_each_landing_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a +%.csv": "\r\n".join(
            [
                '\ufeff" transaction_date ";store_id;store_id',
                '2025-07-01;"7;""8""";9',
                "",
                "short",
                "1;2;3;4",
                "",
            ]
        ),
        "b.csv": "note,store_id,transaction_date\nx, 5 ,\nnote,store_id,transaction_date",
        "c.csv": "Transaction_Date;store_id\n2025-07-01;1\n",
        "d.csv": "transaction_date\n",
    }
    for name, text in files.items():
        write_export(tmp_path, text, name)
    records_df, rejected_files_df = read_raw_files(spark, str(tmp_path), delimiter=None)
    parsed_df, overlong_df = (
        records_df.filter(f"status {operator} 'overlong'") for operator in ("!=", "=")
    )
    lines_df = read_text_files(spark, str(tmp_path)).lines
    assert collect_sorted_rows(
        parsed_df, "file_name", "transaction_date", "store_id", "unit_price"
    ) == [
        ("a +%.csv", "2025-07-01", '7;"8"', None),
        ("a +%.csv", "short", None, None),
        ("b.csv", None, " 5 ", None),
        ("b.csv", "transaction_date", "store_id", None),
    ]
    assert collect_sorted_rows(overlong_df, "line_text") == [("1;2;3;4",)]
    assert collect_sorted_rows(rejected_files_df, "file_name") == [("c.csv",)]
    assert collect_sorted_rows(
        check_files(lines_df),
        "file_name",
        "accepted",
        "data_lines",
        "short_lines",
        "long_lines",
    ) == [
        ("a +%.csv", True, 3, 1, 1),
        ("b.csv", True, 2, 0, 0),
        ("c.csv", False, 1, None, None),
        ("d.csv", True, 0, 0, 0),
    ]


def test_landing_file_header_applies_to_all_splits(spark, tmp_path, split_files):
    write_export(
        tmp_path,
        "transaction_date;store_id\n"
        + "".join(f"2025-07-01;{n}\n" for n in range(1000)),
    )
    store_ids_df = read_raw_files(
        spark, str(tmp_path), delimiter=None
    ).records.selectExpr("int(store_id)")
    assert collect_sorted_rows(store_ids_df) == list(zip(range(1000)))


def test_landing_folder_may_be_empty_but_must_exist(spark, tmp_path):
    assert read_raw_files(spark, str(tmp_path), delimiter=None).lines().count() == 0
    with pytest.raises(FileNotFoundError):
        read_raw_files(spark, str(tmp_path / "nothing"), delimiter=None)
