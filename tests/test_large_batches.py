"""Batches with too many keys to broadcast produce the same results and shuffle few full rows."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

from tests.samples import (
    collect_by_id,
    make_raw_line,
    lines,
    collect_sorted_rows,
    sale,
    make_sales_df,
)
from tillhouse.operators.joins import BROADCAST_SETTING
from tillhouse.plans.file_loads import backfill_files
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.rejects import read_rejects
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE, upsert_into
from tillhouse.streaming import loads

DAY, COUNT, TEXT_BYTES = "2025-01-01", 1000, 1000
MAX_SHUFFLE_BYTES = COUNT * TEXT_BYTES // 4


@pytest.fixture(autouse=True)
def few_keys_fit_a_broadcast(setting) -> None:
    setting(BROADCAST_SETTING, 4800)


def make_long_text(seed: int) -> str:
    """Generate a long product name that is random enough to resist shuffle compression."""
    return Random(seed).randbytes(TEXT_BYTES // 2).hex()


def make_long_line(row_seq: int, line_number: int, **fields: object) -> dict:
    return make_raw_line(
        row_seq,
        str(line_number),
        DAY,
        product_detail=make_long_text(line_number),
        **fields,
    )


def read_quantities(table: StoredTable) -> dict[int, int | None]:
    quantities = collect_by_id(table.reopened().read(), "transaction_qty")
    return {
        int(transaction_id.partition("_")[0]): quantity
        for transaction_id, quantity in quantities.items()
    }


def test_batch_deduplication_shuffles_only_duplicate_keys(spark, target, measured):
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    originals = [make_long_line(i, i) for i in range(COUNT)]
    duplicates = [
        make_long_line(5000, 7, transaction_qty=None),
        make_long_line(-1, 8, transaction_qty="9"),
    ]
    batch_df = lines(
        spark,
        *originals,
        *duplicates,
        make_raw_line(5001, None, DAY),
        make_raw_line(5002, None, DAY),
    )
    with measured() as metrics:
        loads.upsert_lines(batch_df, 0, target)
    assert read_quantities(table) == dict.fromkeys(range(COUNT), 1) | {7: None}
    assert (
        collect_sorted_rows(read_rejects(spark, target), "reasons") == [("bad_id",)] * 2
    )
    assert metrics.shuffled_bytes < MAX_SHUFFLE_BYTES


def test_key_filter_false_positives_do_not_change_results(spark, target, setting):
    setting(BROADCAST_SETTING, 96)
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    corrected_ids = range(0, 300, 5)
    corrections = [
        make_raw_line(1000 + i, str(i), DAY, transaction_qty="2") for i in corrected_ids
    ]
    loads.upsert_lines(
        lines(
            spark, *corrections, *(make_raw_line(i, str(i), DAY) for i in range(300))
        ),
        0,
        target,
    )
    assert read_quantities(table) == dict.fromkeys(range(300), 1) | dict.fromkeys(
        corrected_ids, 2
    )


def test_resent_lines_are_deduplicated_without_shuffling_new_lines(
    spark, target, measured
):
    table = StoredTable.create(spark, target, loads.DISTINCT_LINES)
    # Hashing skips nulls, so these two distinct rows have the same hash.
    colliding_rows = make_raw_line(
        0, "1", None, store_id="3", store_location=None
    ), make_raw_line(0, "1", None, store_id=None, store_location="3")
    first_df = lines(
        spark, colliding_rows[0], *(make_long_line(0, i) for i in range(COUNT))
    )
    later_rows = [make_long_line(1, i) for i in range(COUNT - 5, 2 * COUNT)]
    second_df = lines(
        spark,
        *colliding_rows,
        *later_rows,
        *later_rows[-5:],
        make_long_line(2, 7, store_id=""),
        make_long_line(3, 7, store_id=None),
    )
    loads.pass_new_lines(first_df, 0, target)
    with measured() as metrics:
        loads.pass_new_lines(second_df, 1, target)
    assert metrics.shuffled_bytes < MAX_SHUFFLE_BYTES
    loads.pass_new_lines(second_df, 1, target)
    assert collect_sorted_rows(table.reopened().read()) == collect_sorted_rows(
        first_df.union(second_df).select(*SALES_FIELDS).distinct()
    )


def test_streaming_upsert_shuffles_only_conflicting_rows(spark, target, measured):
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    loads.upsert_lines(
        lines(spark, *(make_long_line(i, i) for i in range(COUNT))), 0, target
    )
    conflicting_rows = make_long_line(5000, 7, transaction_qty=None), make_long_line(
        -1, 8, transaction_qty="9"
    )
    batch_df = lines(
        spark,
        *conflicting_rows,
        *(make_long_line(i, i) for i in range(COUNT, 2 * COUNT)),
    )
    with measured() as metrics:
        loads.upsert_lines(batch_df, 1, target)
    assert read_quantities(table) == dict.fromkeys(range(2 * COUNT), 1) | {7: None}
    assert metrics.shuffled_bytes < MAX_SHUFFLE_BYTES
    version = table.reopened().version
    loads.upsert_lines(batch_df, 1, target)
    assert table.reopened().version == version


def test_upsert_shuffles_only_existing_rows_that_may_match(spark, target, measured):
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    table.append(
        make_sales_df(
            spark,
            *(sale(i, DAY, product_detail=make_long_text(i)) for i in range(COUNT)),
        )
    )
    upsert_ids = range(COUNT - 10, 2 * COUNT)
    batch_df = make_sales_df(
        spark, *(sale(i, DAY, transaction_qty=None) for i in upsert_ids)
    )
    with measured() as metrics:
        assert upsert_into(table, batch_df) == (COUNT, 10)
    assert read_quantities(table) == dict.fromkeys(range(COUNT), 1) | dict.fromkeys(
        upsert_ids
    )
    assert metrics.shuffled_bytes < MAX_SHUFFLE_BYTES


def test_multi_day_backfill_sorts_and_counts_without_rereading_output(
    spark, target, monkeypatch
):
    backfill_files(
        spark,
        lines(spark, make_raw_line(0, "1", "2024-12-31")),
        target,
        "2024-12-31",
        "2024-12-31",
    )
    timestamps = [
        (f"2025-01-{day:02d}", f"0{hour}:00:00")
        for day in range(1, 32)
        for hour in (9, 7, 8)
    ]
    raw_df = lines(
        spark,
        *(
            make_raw_line(i, str(i), day, transaction_time=time)
            for i, (day, time) in enumerate(timestamps)
        ),
    )
    opened_files, original_read = [], CsvFolder.read

    def spy_read(csv_folder: CsvFolder, partitions=None):
        opened_files.extend(Path(path).name for path in csv_folder.folders(partitions))
        return original_read(csv_folder, partitions)

    monkeypatch.setattr(CsvFolder, "read", spy_read)
    assert (
        backfill_files(spark, raw_df, target, "2025-01-01", "2025-01-31").stored
        == len(timestamps) + 1
    )
    assert opened_files == ["part-2024-12-31-00000.csv"]
    records = [
        record
        for file in sorted(Path(target).glob("part-2025*"))
        for record in file.read_text().splitlines()[1:]
    ]
    assert [tuple(record.split(",")[1:3]) for record in records] == sorted(timestamps)
