"""Tests for the jobs that load the operational table and refresh its daily summary."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.samples import (
    SAMPLE_EXPORT_IDS,
    HEADER,
    collect_by_id,
    make_raw_line,
    lines,
    collect_sorted_rows,
    sale,
    make_sales_df,
    write_export,
)
from tillhouse.operators.cursors import DAILY
from tillhouse.plans import star_loads, summaries, table_loads
from tillhouse.plans.runs import read_operational_rows
from tillhouse.sources.rejects import read_rejects
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE


def seed_table(spark, path: str, *rows: dict) -> None:
    StoredTable.create(spark, path, OPERATIONAL_TABLE).append(
        make_sales_df(spark, *rows)
    )


def test_backfill_upserts_without_deleting(spark, tmp_path, target, crash_at):
    source = write_export(tmp_path)
    seed_table(spark, target, sale(3, "2025-01-02"), sale(99, "2025-01-02"))
    with crash_at("target"):
        table_loads.backfill_table(spark, source, target, "2025-01-02", "2025-01-03")
    assert collect_by_id(read_operational_rows(spark, target), "transaction_time") == {
        "3_20250102": 28800,
        "99_20250102": 28800,
    }
    for expected_counts in ((1, 1), (0, 2)):
        report = table_loads.backfill_table(
            spark, source, target, "2025-01-02", "2025-01-03"
        )
        assert (report.inserted, report.updated) == expected_counts
        times = collect_by_id(read_operational_rows(spark, target), "transaction_time")
        assert times == {"1_20250102": 25571, "3_20250102": None, "99_20250102": 28800}


def test_daily_incremental_loads_match_single_backfill(spark, tmp_path, target):
    source = write_export(tmp_path)
    backfill_path = str(tmp_path / "at once")
    reports = table_loads.catch_up_table(
        spark, source, target, pace=DAILY, default_start=date(2025, 1, 2)
    )
    table_loads.backfill_table(spark, source, backfill_path, "2025-01-02", "2025-12-31")
    assert [report.period.start.day for report in reports] == [2, 4, 5]
    assert collect_sorted_rows(
        read_operational_rows(spark, target)
    ) == collect_sorted_rows(read_operational_rows(spark, backfill_path))
    assert set(collect_by_id(read_operational_rows(spark, target), "store_id")) == set(
        SAMPLE_EXPORT_IDS[2:]
    )
    rejects = collect_sorted_rows(read_rejects(spark, target), "source", "reasons")
    assert rejects == [(f"file:{source}", "bad_date"), (f"file:{source}", "bad_id")]


def test_backfill_preserves_quoted_newlines_and_rejects_rows_with_extra_fields(
    spark, tmp_path, target
):
    malformed_line = "2;2025-01-01;08:00:00;1;5;Har;bour;32;3.00;Coffee;Filter;House Rg"
    csv_text = f'{HEADER}\n1;2025-01-01;08:00:00;1;5;Quay;32;3.00;Coffee;Filter;"two\nlines"\n{malformed_line}\n'
    report = table_loads.backfill_table(
        spark, write_export(tmp_path, csv_text), target, "2025-01-01", "2025-01-01"
    )
    assert collect_by_id(read_operational_rows(spark, target), "product_detail") == {
        "1_20250101": "two\nlines"
    }
    ((reasons, record),) = collect_sorted_rows(
        read_rejects(spark, target), "reasons", "record"
    )
    assert (report.rejected, reasons, json.loads(record)["line_text"]) == (
        1,
        "overlong_line",
        malformed_line,
    )


def test_catch_up_terminates_at_max_date(spark, tmp_path, target):
    raw_df = lines(spark, make_raw_line(1, "1", "9999-12-31"))
    star_path = str(tmp_path / "star")
    assert [
        len(table_loads.catch_up_table(spark, raw_df, target)) for _ in range(2)
    ] == [1, 0]
    assert [
        len(star_loads.catch_up_star(spark, target, star_path)) for _ in range(2)
    ] == [1, 0]


def test_multi_day_catch_up_parses_history_once(spark, tmp_path, target, measured):
    history = "".join(f"{line_number};2024-06-01\n" for line_number in range(10_000))
    source = write_export(
        tmp_path, f"{HEADER}\n{history}1;2025-01-01\n1;2025-01-02\n1;2025-01-03\n"
    )
    with measured() as metrics:
        assert len(table_loads.catch_up_table(spark, source, target, pace=DAILY)) == 3
    prescan_and_parse_rows = 2 * 10_000
    assert metrics.read < prescan_and_parse_rows + 1000 and metrics.written < 100


def test_incremental_load_skips_day_without_valid_ids(spark, target):
    raw_df = lines(
        spark,
        make_raw_line(1, "VOID", "2025-01-01"),
        make_raw_line(2, "1", "2025-01-09"),
    )
    assert table_loads.increment_table(spark, raw_df, target).period.start == date(
        2025, 1, 9
    )
    assert table_loads.increment_table(spark, raw_df, target).caught_up


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, tmp_path, target):
    seed_table(spark, target, sale(1, "2025-01-04"))
    Path(target, "versions", "00000003.json").write_text("damaged on purpose")
    with pytest.raises(json.JSONDecodeError):
        table_loads.increment_table(spark, write_export(tmp_path), target)


def test_insert_only_load_keeps_first_version_and_is_idempotent(
    spark, tmp_path, target
):
    source = write_export(tmp_path)
    reports = [
        table_loads.insert_new_transactions(
            spark, source, target, "2025-01-01", "2025-01-01"
        )
        for _ in range(2)
    ]
    assert [report.inserted for report in reports] == [2, 0]
    assert collect_by_id(read_operational_rows(spark, target), "transaction_qty") == {
        "1_20250101": 2,
        "2_20250101": 1,
    }


def test_landing_load_prefers_later_files_and_records_rejects(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    header = "transaction_id;transaction_date;transaction_qty"
    write_export(
        landing_dir,
        f"{header}\n1;2025-07-01;1\n1;2025-07-01;2\n2;2025-07-01;3\n3;soon;4\n",
        "B.csv",
    )
    write_export(
        landing_dir,
        "transaction_date,transaction_id\n2025-07-01,2\n2025-07-01,1,surplus\n",
        "a.csv",
    )
    write_export(landing_dir, header.replace(";", "\t"), "tabs.csv")
    report = table_loads.load_landing_folder(spark, str(landing_dir), target)
    assert (report.inserted, report.rejected, report.refused_files) == (
        2,
        2,
        ("tabs.csv",),
    )
    assert collect_by_id(read_operational_rows(spark, target), "transaction_qty") == {
        "1_20250701": 2,
        "2_20250701": None,
    }
    assert collect_sorted_rows(read_rejects(spark, target), "reasons") == [
        ("bad_date",),
        ("no_date_column",),
        ("overlong_line",),
    ]


def test_landing_load_accounts_for_every_file_and_preserves_rejects_from_other_sources(
    spark, tmp_path, target
):
    csv_template = "transaction_id;transaction_date\n{};2025-07-01\n0;soon\n"
    for line_number, relative_path in enumerate(
        ["first/a.csv", "second/a.csv", "second/north/a.csv", "second/_hub.csv"], 1
    ):
        write_export(
            (tmp_path / relative_path).parent,
            csv_template.format(line_number),
            Path(relative_path).name,
        )
    for folder in ("first", "second", "second"):
        report = table_loads.load_landing_folder(spark, str(tmp_path / folder), target)
    assert report.refused_files == ("_hub.csv",)
    assert list(collect_by_id(read_operational_rows(spark, target), "store_id")) == [
        f"{line_number}_20250701" for line_number in (1, 2, 3)
    ]
    rejects = [
        (Path(source).name, reasons)
        for source, reasons, _ in collect_sorted_rows(read_rejects(spark, target))
    ]
    assert rejects == [
        ("first", "bad_date"),
        *[("second", "bad_date")] * 2,
        ("second", "hidden_name"),
    ]


def test_reloads_only_days_with_late_arriving_rows(spark, target):
    seed_table(spark, target, sale(1, "2025-01-01"), sale(1, "2025-01-02"))
    raw_df = lines(
        spark,
        make_raw_line(1, "1", "2025-01-01", transaction_qty="2"),
        make_raw_line(
            2,
            "1",
            "2025-01-02",
            transaction_qty="5",
            received_at=datetime(2025, 1, 2, 23, 59),
        ),
        make_raw_line(3, "2", "2025-01-01", received_at=datetime(2025, 1, 3)),
        make_raw_line(4, "1", "2025-01-03", received_at=datetime(2025, 1, 3)),
    )
    report_df = table_loads.backfill_late_days(spark, raw_df, target)
    assert collect_sorted_rows(report_df) == [
        (date(2025, 1, 1), 1, 1, 1, Decimal(45), Decimal(135))
    ]
    table_loads.backfill_late_days(spark, raw_df, target)
    quantities = collect_by_id(read_operational_rows(spark, target), "transaction_qty")
    assert quantities == {"1_20250101": 2, "2_20250101": 1, "1_20250102": 1}


def test_daily_summary_reflects_changed_transaction_date_after_crash(
    spark, tmp_path, target, crash_at
):
    summary_path = str(tmp_path / "summary")
    seed_table(
        spark,
        target,
        sale(1, "2025-01-01"),
        sale(1, "2025-01-02", transaction_date=None),
    )
    summaries.build_daily_summary(spark, target, summary_path)
    summary_table = StoredTable(spark, summary_path, summaries.LOCATION_SUMMARY)
    backfill_args = (
        spark,
        lines(spark, make_raw_line(1, "1", "2025-01-02")),
        target,
        summary_path,
        "2025-01-02",
        "2025-01-02",
    )
    with crash_at("summary", after=1):
        summaries.backfill_table_and_summary(*backfill_args)
    assert summaries.backfill_table_and_summary(*backfill_args).updated == 1
    refreshed_table = summary_table.reopened()
    assert collect_sorted_rows(refreshed_table.read()) == [
        (date(2025, 1, day), "Harbour", 1, 1, Decimal(45)) for day in (1, 2)
    ]
    assert refreshed_table.folders(["2025-01-01"]) == summary_table.folders(
        ["2025-01-01"]
    )
