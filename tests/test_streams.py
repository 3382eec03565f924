"""Tests for streaming jobs under restarts, crashes, and late or out-of-order data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    SAMPLE_EXPORT,
    HEADER,
    make_arrow_table,
    collect_by_id,
    make_raw_line,
    lines,
    collect_sorted_rows,
    sale,
    write_export,
)
from tests.sql_check import assert_matches_sql
from tillhouse.plans.runs import read_operational_rows
from tillhouse.plans.table_loads import backfill_table
from tillhouse.plans.uploads import get_validation_results_table
from tillhouse.queries import shared_sql, streams
from tillhouse.schemas import OPERATIONAL_SALES, RAW_EXPORT
from tillhouse.sources.rejects import read_rejects
from tillhouse.sources.stars import SNAPSHOT_STAR, StoredStar
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE
from tillhouse.streaming import feed_gaps, figures, loads, uploads
from tillhouse.streaming.runs import read_file_stream


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a helper that writes any given rows to one input file, then streams all unprocessed files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(start_stream, *rows: dict, schema=RAW_EXPORT) -> None:
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema), input_dir / f"{uuid4().hex}.parquet"
            )
        start_stream(
            read_file_stream(spark, str(input_dir), schema), target, once=True
        ).awaitTermination()

    return write_and_process


def test_upsert_keeps_highest_row_seq_regardless_of_batch_order(
    spark, target, deliver, crash_at
):
    deliver(
        loads.stream_into_table,
        make_raw_line(5, "1", "2025-01-01", transaction_qty="5"),
        make_raw_line(6, "2", "2025-01-01"),
    )
    late_rows = [
        make_raw_line(1, "1", "2025-01-01"),
        make_raw_line(7, "2", "2025-01-01", transaction_qty=None),
        make_raw_line(8, "3", "never"),
    ]
    with crash_at("target"):
        deliver(loads.stream_into_table, *late_rows)
    deliver(loads.stream_into_table)
    assert collect_by_id(read_operational_rows(spark, target), "transaction_qty") == {
        "1_20250101": 5,
        "2_20250101": None,
    }
    assert collect_sorted_rows(read_rejects(spark, target), "reasons") == [
        ("bad_date",)
    ]

    table = StoredTable(spark, target, OPERATIONAL_TABLE)
    loads.upsert_lines(lines(spark, *late_rows), 1, target)
    assert table.reopened().version == table.version


def test_streamed_till_exports_match_backfill_regardless_of_file_order(
    spark, tmp_path, target, crash_at
):
    input_dir = tmp_path / "inbox"
    backfill_path = str(tmp_path / "backfilled")

    def run_stream(table_path: str = target) -> None:
        loads.stream_till_export(
            spark, str(input_dir), table_path, files_per_batch=1, once=True
        ).awaitTermination()

    write_export(
        input_dir,
        'transaction_qty;transaction_date;transaction_id\n9;2025-01-01;2\n1;"cut',
        "night [2].csv",
    )
    with crash_at("target"):
        run_stream()
    write_export(input_dir, SAMPLE_EXPORT, "night [1].csv")
    write_export(input_dir, "no;such;columns\n", "other.csv")
    run_stream()
    backfill_table(spark, str(input_dir), backfill_path, "2025-01-01", "2025-12-31")
    assert collect_sorted_rows(
        read_operational_rows(spark, target)
    ) == collect_sorted_rows(read_operational_rows(spark, backfill_path))
    assert collect_sorted_rows(read_rejects(spark, target)) == collect_sorted_rows(
        read_rejects(spark, backfill_path)
    )
    assert read_rejects(spark, target).count() == 4

    table = StoredTable(spark, backfill_path, OPERATIONAL_TABLE)
    run_stream(backfill_path)
    assert (
        table.reopened().version == table.version
        and collect_by_id(table.read(), "transaction_qty")["2_20250101"] == 9
    )


def test_stale_streamed_row_does_not_overwrite_backfill(spark, target, deliver):
    correction_df = lines(
        spark, make_raw_line(5, "1", "2025-01-01", transaction_qty="9")
    )
    backfill_table(spark, correction_df, target, "2025-01-01", "2025-01-01")
    deliver(loads.stream_into_table, make_raw_line(4, "1", "2025-01-01"))
    assert collect_by_id(read_operational_rows(spark, target), "transaction_qty") == {
        "1_20250101": 9
    }


def test_csv_stream_preserves_quoted_newlines_and_rejects_rows_with_extra_fields(
    spark, tmp_path, target
):
    common_fields = ";2025-01-01;08:00:00;1;5;Quay;32;3.00;Coffee;Filter;"
    write_export(
        tmp_path / "inbox",
        f'row_seq;received_at;{HEADER}\n1;;1{common_fields}"a\nb"\n2;;2{common_fields}a;b\n',
    )
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), RAW_EXPORT, "csv")
    loads.stream_into_table(stream_df, target, once=True).awaitTermination()
    assert collect_by_id(read_operational_rows(spark, target), "product_detail") == {
        "1_20250101": "a\nb"
    }
    assert collect_sorted_rows(read_rejects(spark, target), "reasons") == [
        ("overlong_line",)
    ]


def test_default_trigger_interval_is_five_minutes(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    query = loads.stream_into_table(
        read_file_stream(spark, str(tmp_path / "inbox"), RAW_EXPORT), target
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 5 * 60 * 1000
    finally:
        query.stop()


def test_surrogate_keys_are_stable_across_batches_and_crashes(
    spark, target, deliver, crash_at
):
    with crash_at("fact_sales"):
        deliver(loads.stream_into_star, sale(1, "2025-01-02"), schema=OPERATIONAL_SALES)
    second_batch = sale(2, "2025-01-02", store_location="Quay"), sale(1, "2024-01-01")
    deliver(loads.stream_into_star, *second_batch, schema=OPERATIONAL_SALES)
    facts = collect_sorted_rows(
        StoredStar(spark, target).facts.read(),
        "transaction_id",
        "date_id",
        "store_id",
        "product_id",
    )
    assert facts == [
        ("1_20240101", 2, 1, 1),
        ("1_20250102", 1, 1, 1),
        ("2_20250102", 1, 2, 1),
    ]


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"])
def test_streamed_star_matches_bulk_merge_except_for_new_surrogate_key_values(
    spark, request, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    key_columns = [key_column for key_column, _, _ in shared_sql.DIMENSIONS.values()]
    key_columns_sql = ", ".join(key_columns)
    first_fact_per_key = [
        f"min(transaction_id) OVER (PARTITION BY {name}) AS {name}"
        for name in key_columns
    ]
    facts_df = streams.stream_star_merge(spark, data_dir).selectExpr(
        f"* EXCEPT ({key_columns_sql})", *first_fact_per_key
    )
    merge_ctes = f"WITH {shared_sql.usable()}, {shared_sql.STAR_MERGE_CTES}"
    sql = f"{merge_ctes} SELECT * EXCLUDE ({key_columns_sql}), {', '.join(first_fact_per_key)} FROM merged"
    assert_matches_sql(facts_df, sql, data_dir)


def test_archive_writes_each_row_exactly_once_on_batch_replay(spark, target, deliver):
    deliver(
        loads.stream_into_archive,
        make_raw_line(1, "1", "2025-01-02"),
        make_raw_line(2, "1", "never"),
    )
    for commit_file in Path(target, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    deliver(
        loads.stream_into_archive,
        make_raw_line(3, "1", "2025-01-02 08:00"),
        make_raw_line(4, "1", "2024-12-01"),
    )
    assert collect_sorted_rows(
        loads.read_archive(spark, target), "row_seq", "transaction_date", "sale_date"
    ) == [
        (1, "2025-01-02", date(2025, 1, 2)),
        (2, "never", None),
        (3, "2025-01-02 08:00", date(2025, 1, 2)),
        (4, "2024-12-01", date(2024, 12, 1)),
    ]


def test_deduplicates_resent_rows_across_restarts(spark, target, deliver):
    deliver(
        loads.stream_distinct_lines,
        make_raw_line(1, "7", "2025-01-01"),
        make_raw_line(2, None, None),
        make_raw_line(3, None, None),
    )
    deliver(
        loads.stream_distinct_lines,
        make_raw_line(4, "7", "2025-01-01"),
        make_raw_line(5, "7.0", "2025-01-01"),
        make_raw_line(6, None, None),
    )
    deliver(loads.stream_distinct_lines, make_raw_line(7, "", None))
    deduplicated_df = StoredTable(spark, target, loads.DISTINCT_LINES).read()
    assert collect_sorted_rows(deduplicated_df, "transaction_id") == [
        (None,),
        ("",),
        ("7",),
        ("7.0",),
    ]


def test_long_running_stream_compacts_appended_data(
    spark, target, deliver, monkeypatch
):
    monkeypatch.setattr(loads, "MAX_FOLDERS_PER_PARTITION", 2)
    folder_counts = []
    for line_number in "123":
        deliver(
            loads.stream_distinct_lines, make_raw_line(1, line_number, "2025-01-01")
        )
        table = StoredTable(spark, target, loads.DISTINCT_LINES)
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1]
    assert collect_sorted_rows(table.read(), "transaction_id") == list(zip("123"))


def test_hourly_metrics_count_late_row_once_after_crash(
    spark, target, deliver, crash_at
):
    start_stream = figures.stream_hourly_figures
    schema = OPERATIONAL_SALES
    deliver(
        start_stream,
        sale(1, "2025-01-01", store_id=None),
        sale(1, "2025-06-01", transaction_time=-1),
        schema=schema,
    )
    with crash_at("target"):
        deliver(
            start_stream,
            sale(2, "2025-01-01", store_id=None, transaction_time=86400 + 32399),
            schema=schema,
        )
    deliver(start_stream, schema=schema)
    assert collect_sorted_rows(
        StoredTable(spark, target, figures.HOURLY_METRICS).read()
    ) == [
        (None, datetime(2025, 1, 1, 8), 2, 2, Decimal(90)),
        ("9", datetime(2025, 6, 1, 23), 1, 1, Decimal(45)),
    ]


def test_category_totals_retract_superseded_row_after_crash(
    spark, target, deliver, crash_at
):
    start_stream = figures.stream_category_totals
    deliver(
        start_stream,
        make_raw_line(2, "1", "2025-01-01"),
        make_raw_line(3, "1", "2025-01-02"),
    )
    with crash_at("target"):
        deliver(
            start_stream,
            make_raw_line(
                9, "1", "2025-01-01", product_category="Tea", transaction_qty="2"
            ),
        )
    deliver(
        start_stream, make_raw_line(1, "1", "2025-01-02", product_category="Outdated")
    )
    assert collect_sorted_rows(
        StoredTable(spark, target, figures.CATEGORY_TOTALS).read()
    ) == [
        (date(2025, 1, 1), "Tea", 1, 2, Decimal(90)),
        (date(2025, 1, 2), "Coffee", 1, 1, Decimal(45)),
    ]


def test_late_data_splits_feed_gap_and_replay_does_not_double_count(
    spark, target, deliver, crash_at
):
    def make_rows_received_at(*timestamps: datetime) -> list[dict]:
        return [
            make_raw_line(0, "1", None, store_id="09.0", received_at=timestamp)
            for timestamp in timestamps
        ]

    first, next_day, middle, last = (datetime(2025, 1, day, 12) for day in (1, 2, 5, 9))
    deliver(feed_gaps.stream_feed_gaps, *make_rows_received_at(first, last))
    gaps_table = StoredTable(spark, target, feed_gaps.FEED_GAPS)
    assert collect_sorted_rows(gaps_table.read()) == [("9", first, last, 1)]
    with crash_at("target"):
        deliver(
            feed_gaps.stream_feed_gaps, *make_rows_received_at(next_day, middle, last)
        )
    deliver(feed_gaps.stream_feed_gaps)
    assert collect_sorted_rows(gaps_table.reopened().read()) == [
        ("9", next_day, middle, 1),
        ("9", middle, last, 2),
    ]


def test_snapshot_star_reflects_latest_valid_upload(spark, tmp_path, target, crash_at):
    def write_upload(
        day: int,
        line_number: int,
        object_name: str = "transformed.csv",
        time: str = "08:00:00",
        header: str = HEADER,
    ):
        folder = (
            tmp_path
            / "bucket"
            / f"object_name={object_name}"
            / f"uploaded_at=2025-07-0{day} 02%3A00%3A00"
        )
        row = f"{line_number}_20250701,2025-07-01,{time},1,9,Harbour,32,45.00,,,"
        write_export(
            folder, f"{header.replace(';', ',')}\n{row}\n", f"{line_number}.csv"
        )

    def process_uploads() -> list[str]:
        uploads.stream_uploads(
            spark, str(tmp_path / "bucket"), target, once=True
        ).awaitTermination()
        facts_df = StoredStar(spark, target, SNAPSHOT_STAR).facts.read()
        return [
            transaction_id.partition("_")[0]
            for transaction_id in collect_by_id(facts_df, "date_id")
        ]

    write_upload(3, 30)
    with crash_at("dim_store"):
        process_uploads()
    assert process_uploads() == ["30"]

    write_upload(2, 20)
    write_upload(4, 40, time="8 o'clock")
    write_upload(5, 50, object_name="Transformed.csv")
    write_upload(6, 60, header=HEADER.replace("unit_price", "price"))
    assert process_uploads() == ["30"]
    failed_checks_df = (
        get_validation_results_table(spark, target)
        .read()
        .filter("null_rows + malformed_rows > 0")
    )
    assert collect_sorted_rows(failed_checks_df, "column_name") == [
        ("transaction_time",),
        ("unit_price",),
    ]

    write_upload(3, 31)
    assert process_uploads() == ["30", "31"]
    write_upload(3, 32, time="")
    assert process_uploads() == ["20"]

    write_upload(7, 70)
    write_upload(7, 71, header=HEADER.replace("product_type", "kind"))
    assert process_uploads() == ["20"]
    write_upload(8, 80)
    assert process_uploads() == ["80"]
