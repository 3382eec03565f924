"""Tests for jobs that write CSV files. The output is read back with Python's csv module."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.samples import (
    SAMPLE_EXPORT,
    SAMPLE_EXPORT_IDS,
    SimulatedCrash,
    collect_by_id,
    make_raw_line,
    lines,
    collect_sorted_rows,
    sale,
    make_sales_df,
    write_export,
)
from tillhouse.operators.cursors import Pace
from tillhouse.periods import DateRange
from tillhouse.plans import file_loads
from tillhouse.plans.runs import catch_up
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.rejects import read_rejects
from tillhouse.sources.tables import ROWS_PER_FILE_KEY
from tillhouse.sources.targets import PROCESSED_FILE, RAW_ARCHIVE
from tillhouse.storage import Folder


def read_delivered_ids(folder: str) -> list[str]:
    """Return transaction ids in file path and row order, as a non-Spark consumer would read them."""
    ids = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            ids += [row["transaction_id"] for row in csv.DictReader(csv_file)]
    return ids


def test_backfill_writes_chronological_output_and_is_idempotent(
    spark, tmp_path, target
):
    source = write_export(tmp_path)
    for expected_inserted in (6, 0):
        report = file_loads.backfill_files(
            spark, source, target, "2025-01-01", "2025-01-04"
        )
        assert (report.inserted, report.rejected, report.stored) == (
            expected_inserted,
            2,
            6,
        )
        assert read_delivered_ids(target) == SAMPLE_EXPORT_IDS[:6]
        assert collect_sorted_rows(read_rejects(spark, target), "reasons") == [
            ("bad_date",),
            ("bad_id",),
        ]


def test_backfill_deletes_days_missing_from_batch_unless_batch_is_empty(
    spark, tmp_path, target
):
    file_loads.backfill_files(
        spark, write_export(tmp_path), target, "2025-01-01", "2025-01-04"
    )
    single_row_df = lines(spark, make_raw_line(1, "1", "2024-12-31"))
    file_loads.backfill_files(spark, single_row_df, target, "2025-01-01", "2025-01-02")
    assert read_delivered_ids(target) == SAMPLE_EXPORT_IDS[:6]
    file_loads.backfill_files(spark, single_row_df, target, "2024-12-31", "2025-01-02")
    assert read_delivered_ids(target) == ["1_20241231", "6_20250104", "5_20250104"]


def test_missing_source_raises_before_target_is_created(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError):
        file_loads.increment_files(spark, str(tmp_path / "nothing.csv"), target)
    assert not Path(target).exists()


def test_incremental_load_skips_date_gaps_and_recovers_from_crash(
    spark, tmp_path, target, crash_at
):
    source = write_export(tmp_path)
    with crash_at("target"):
        file_loads.increment_files(spark, source, target)
    reports = catch_up(lambda: file_loads.increment_files(spark, source, target))
    assert [report.period.start.day for report in reports] == [1, 2, 4, 5]
    assert read_delivered_ids(target) == SAMPLE_EXPORT_IDS


def test_next_run_completes_partially_committed_day(
    spark, tmp_path, target, setting, monkeypatch
):
    setting(ROWS_PER_FILE_KEY, 1)
    source = write_export(tmp_path)
    original_rename = Folder.rename

    def rename_one_and_crash(folder, name, new_name):
        original_rename(folder, name, new_name)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "rename", rename_one_and_crash)
        file_loads.increment_files(spark, source, target)
    assert read_delivered_ids(target) == SAMPLE_EXPORT_IDS[:1]
    assert file_loads.increment_files(spark, source, target).period.start.day == 2
    assert read_delivered_ids(target) == SAMPLE_EXPORT_IDS[:4]


def test_next_read_recovers_day_after_failed_rename(
    spark, tmp_path, target, monkeypatch
):
    source = write_export(tmp_path)
    original_rename = Folder.rename

    def crash_on_first_day(folder, name, new_name):
        if "2025-01-01" in new_name:
            raise SimulatedCrash
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "rename", crash_on_first_day)
        file_loads.backfill_files(spark, source, target, "2025-01-01", "2025-01-02")
    assert 0 < len(read_delivered_ids(target)) < 4
    assert CsvFolder(spark, target, PROCESSED_FILE).read().count() == 4
    assert read_delivered_ids(target) == SAMPLE_EXPORT_IDS[:4]


def test_export_does_not_overwrite_folder_with_unmanaged_files(spark, tmp_path, target):
    sales_df = make_sales_df(spark, sale(1, "2025-01-01"))
    file_loads.export_sorted_csv(spark, sales_df, target)
    for folder in (Path(target), tmp_path / "other"):
        write_export(folder, "precious", "notes.csv")
        with pytest.raises(FileExistsError):
            file_loads.export_sorted_csv(spark, sales_df, str(folder))
        assert (folder / "notes.csv").read_text() == "precious"


def test_incremental_load_stalls_at_date_gap_without_skip_gaps(spark, tmp_path, target):
    source = write_export(tmp_path)
    first_report = file_loads.increment_files(
        spark, source, target, pace=Pace(days=3, skip_gaps=False)
    )
    assert first_report.period == DateRange.parse("2025-01-01", "2025-01-02")
    assert (
        file_loads.increment_files(
            spark, source, target, pace=Pace(skip_gaps=False)
        ).period
        is None
    )


def test_raw_archive_appends_each_day_once_without_cleaning(
    spark, tmp_path, target, crash_at
):
    landing_dir = tmp_path / "landing"
    write_export(
        landing_dir,
        SAMPLE_EXPORT.replace("2;2025-01-01;07:09", "2;2025-01-01 23:59;07:09"),
    )
    write_export(landing_dir, "id;day\n1;2024-01-01\n", "other.csv")
    with crash_at("target"):
        file_loads.increment_raw_append(spark, str(landing_dir), target)
    report = file_loads.increment_raw_append(spark, str(landing_dir), target)
    assert (report.inserted, report.refused_files) == (3, ("other.csv",))
    archive = CsvFolder(spark, target, RAW_ARCHIVE)
    archived_rows = collect_sorted_rows(
        archive.read(), "transaction_id", "transaction_time", "unit_price"
    )
    assert archived_rows == [
        ("1", "7:06:11", "3.00"),
        ("2", "07:08:56", "3.10"),
        ("2", "07:09:00", "3.10"),
    ]


def test_files_written_by_many_tasks_are_chronological_in_name_order(
    spark, tmp_path, many_tasks
):
    rng = random.Random(1)
    event_times = [
        (f"2025-0{rng.randint(1, 3)}-1{rng.randrange(2)}", rng.choice("123x"))
        for _ in range(400)
    ]
    raw_df = lines(
        spark,
        *(
            make_raw_line(n, str(n), day, transaction_time=f"{hour}:0:0")
            for n, (day, hour) in enumerate(event_times)
        ),
    )
    sorted_keys = sorted(
        (day, hour, f"{n}_{day.replace('-', '')}")
        for n, (day, hour) in enumerate(event_times)
    )
    expected = [transaction_id for _, _, transaction_id in sorted_keys]
    processed_dir = str(tmp_path / "processed")
    file_loads.backfill_files(spark, raw_df, processed_dir, "2025-01-01", "2025-12-31")
    assert read_delivered_ids(processed_dir) == expected
    processed_df = CsvFolder(spark, processed_dir, PROCESSED_FILE).read()
    assert file_loads.export_sorted_csv(
        spark, processed_df, export_dir := str(tmp_path / "export")
    ) == len(expected)
    assert len(list(Path(export_dir).glob("*.csv"))) > 1
    assert read_delivered_ids(export_dir) == expected


def test_export_overwrites_previous_output_and_sorts_null_dates_last(
    spark, target, setting
):
    setting(ROWS_PER_FILE_KEY, 2)
    file_loads.export_sorted_csv(
        spark, make_sales_df(spark, *(sale(n, "2024-01-01") for n in range(9))), target
    )
    assert len(list(Path(target).glob("*.csv"))) >= 5
    sales_df = make_sales_df(
        spark,
        sale(1, "2025-01-01", transaction_date=None),
        sale(2, "2025-01-01", transaction_time=-1),
        sale(3, "2025-01-01", transaction_time=90001),
    )
    file_loads.export_sorted_csv(spark, sales_df, target)
    assert read_delivered_ids(target) == [f"{n}_20250101" for n in (3, 2, 1)]
    assert spark.read.csv(target, header=True).count() == 3
    positions = collect_by_id(
        file_loads.read_sorted_export(spark, target), "row_position"
    )
    assert positions == {"3_20250101": 1, "2_20250101": 2, "1_20250101": 3}


def test_export_round_trips_edge_case_strings(spark, target):
    rows = [
        sale(number, "2025-01-01", product_detail=text)
        for number, text in enumerate(EDGE_CASE_TEXTS)
    ]
    file_loads.export_sorted_csv(spark, make_sales_df(spark, *rows), target)
    details = collect_by_id(
        file_loads.read_sorted_export(spark, target), "product_detail"
    )
    assert details == {
        row["transaction_id"]: row["product_detail"] or None for row in rows
    }
