"""Test that stored tables commit atomically, touch as little data as possible, and never delete files."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, nullif

from tests.samples import collect_by_id, collect_sorted_rows, sale, make_sales_df
from tillhouse.periods import DateRange
from tillhouse.runtime import checkpoint_rows, get_scratch_dir
from tillhouse.sources.tables import ROWS_PER_FILE_KEY, PARTITION_GRAIN_KEY, StoredTable
from tillhouse.sources.targets import (
    OPERATIONAL_TABLE,
    PROCESSED_FILE,
    insert_absent_into,
    upsert_into,
)
from tillhouse.storage import materialized


@pytest.fixture
def table(spark, tmp_path, setting) -> StoredTable:
    setting(PARTITION_GRAIN_KEY, "month")
    table = StoredTable.create(
        spark, str(tmp_path / "sales table 100%"), OPERATIONAL_TABLE
    )
    table.append(
        make_sales_df(
            spark, sale(1, "2025-01-01"), sale(2, "2025-01-02"), sale(1, "2025-02-01")
        )
    )
    return table


def list_files(path: str) -> set[Path]:
    return {file for file in Path(path).rglob("*") if file.is_file()}


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    january_dir, february_dir = table.folders()
    upsert_counts = upsert_into(
        table,
        make_sales_df(
            spark, sale(1, "2025-01-01", transaction_qty=None), sale(2, "2025-02-01")
        ),
    )
    assert upsert_counts == (1, 1)
    assert january_dir not in table.folders() and february_dir in table.folders()
    quantities = collect_by_id(table.reopened().read(), "transaction_qty")
    assert quantities == {
        "1_20250101": None,
        "2_20250102": 1,
        "1_20250201": 1,
        "2_20250201": 1,
    }


def test_upsert_matches_by_id_regardless_of_transaction_date(spark, table):
    misdated_rows = [
        sale(3, "2025-03-01", transaction_date=None),
        sale(4, "2025-03-01", transaction_date=date(2001, 1, 1)),
    ]
    table.append(
        make_sales_df(spark, *misdated_rows, sale(5, "2025-05-01", transaction_id="x"))
    )
    batch_df = make_sales_df(
        spark,
        sale(3, "2025-03-01"),
        sale(4, "2025-03-01"),
        sale(5, "2025-04-01", transaction_id="x"),
    )
    assert upsert_into(table.reopened(), batch_df) == (0, 3)
    assert table.reopened().read().count() == 6
    assert list(collect_by_id(table.reopened().read_near(["2025-02"]), "store_id")) == [
        "1_20250201"
    ]
    assert list(
        collect_by_id(table.reopened().read_near(["2025-02", "undated"]), "store_id")
    ) == ["1_20250201", "x"]


def test_single_row_upsert_rewrites_one_day_by_default_without_shuffling_existing_rows(
    spark, target, measured
):
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    table.append(
        make_sales_df(
            spark,
            *(sale(i, f"2025-01-0{day}") for day in (1, 2, 3) for i in range(500)),
        )
    )
    correction_df = checkpoint_rows(
        make_sales_df(spark, sale(7, "2025-01-02", transaction_qty=9))
    )
    with measured() as metrics:
        assert upsert_into(table, correction_df) == (0, 1)
    assert metrics.written == 500 and metrics.shuffled < 10


def test_only_large_partitions_are_split_across_write_tasks(
    spark, target, setting, nothing_is_small
):
    setting(ROWS_PER_FILE_KEY, 100)
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE)
    rows = [
        sale(i, f"2025-01-{day}")
        for day in range(10, 25)
        for i in range(900 if day == 10 else 20)
    ]
    upsert_into(table, make_sales_df(spark, *rows).repartition(4))
    large_partition_tasks, *small_partition_tasks = (
        {file.name[:10] for file in Path(folder).glob("part-*")}
        for folder in table.folders()
    )
    assert len(large_partition_tasks) > 2 and {
        len(tasks) for tasks in small_partition_tasks
    } == {1}


def test_date_range_and_latest_date_reads_prune_partitions(spark, table):
    table.append(make_sales_df(spark, sale(3, "2025-03-01", transaction_date=None)))
    assert (
        table.read(table.partitions_between(date(2024, 1, 1), date(2025, 1, 1))).count()
        == 2
    )
    assert list(collect_by_id(table.read_latest(), "store_id")) == ["1_20250201"]


@pytest.mark.parametrize(
    ("grain", "adopted"), [("day", False), ("month", False), ("day", True)]
)
def test_clearing_date_range_preserves_rows_outside_it(
    spark, tmp_path, target, setting, grain, adopted
):
    setting(PARTITION_GRAIN_KEY, grain)
    days = ["2025-01-30", "2025-01-31", "2025-02-14", "2025-03-01", "2025-03-02"]
    make_sales_df(spark, *(sale(1, day) for day in days)).write.parquet(
        existing_path := str(tmp_path / "existing")
    )
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE, adopt=existing_path)
    table.compact(keep_adopted=adopted)
    upsert_into(
        table,
        make_sales_df(spark, sale(2, "2025-02-01")),
        clearing=DateRange.parse(days[1], days[3]),
    )
    assert list(collect_by_id(table.read(), "store_id")) == [
        "1_20250130",
        "1_20250302",
        "2_20250201",
    ]


def test_opening_table_with_mismatched_layout_raises(spark, table):
    with pytest.raises(ValueError, match="another kind"):
        StoredTable(spark, table.path, PROCESSED_FILE)


def test_insert_absent_preserves_existing_rows(spark, table):
    batch_df = make_sales_df(
        spark,
        sale(1, "2025-01-01", transaction_qty=9),
        sale(9, "2025-01-01", transaction_qty=9),
    )
    assert insert_absent_into(table, batch_df) == 1
    assert collect_by_id(table.read(["2025-01"]), "transaction_qty") == {
        "1_20250101": 1,
        "2_20250102": 1,
        "9_20250101": 9,
    }


def test_noop_batch_does_not_commit_new_version(spark, table):
    version = table.version
    assert upsert_into(table, make_sales_df(spark)) == (0, 0)
    assert insert_absent_into(table, table.read()) == 0
    assert table.reopened().version == version


def test_failed_write_leaves_table_unchanged(spark, table):
    before = collect_sorted_rows(table.read())
    null_id_df = table.read().withColumn(
        "transaction_id", nullif("transaction_id", lit("1_20250201"))
    )
    with pytest.raises(SparkRuntimeException, match="transaction_id"):
        table.replace(null_id_df)
    assert collect_sorted_rows(table.reopened().read()) == before


def test_replace_preserves_reader_snapshot_and_old_files(spark, table):
    snapshot_df = table.read()
    old_folders = table.folders()
    old_files = list_files(table.path)
    table.replace(make_sales_df(spark, sale(5, "2025-05-05")))
    assert snapshot_df.count() == 3 and table.read().count() == 1
    assert old_files < list_files(table.path)
    assert table.expired_folders() == old_folders


def test_staged_rows_are_neither_visible_nor_expired(spark, table):
    table.stage(make_sales_df(spark, sale(5, "2025-05-05")))
    assert table.reopened().read().count() == 3
    assert table.expired_folders() == []


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, table):
    table.reopened().append(make_sales_df(spark, sale(7, "2025-01-01")))
    with pytest.raises(FileExistsError):
        table.append(make_sales_df(spark, sale(8, "2025-01-01")))
    assert table.reopened().read().count() == 4


def test_directory_with_unrelated_files_is_not_treated_as_empty_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        StoredTable.ensure(spark, str(tmp_path), OPERATIONAL_TABLE)
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path), OPERATIONAL_TABLE)


def test_adopted_files_are_used_in_place_and_never_changed(spark, tmp_path, target):
    existing_path = str(tmp_path / "existing")
    make_sales_df(spark, sale(1, "2025-01-01"), sale(1, "2025-02-01")).write.parquet(
        existing_path
    )
    original_files = list_files(existing_path)
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE, adopt=existing_path)
    assert upsert_into(table, make_sales_df(spark, sale(2, "2025-02-01"))) == (1, 0)
    assert upsert_into(
        table, make_sales_df(spark, sale(1, "2025-01-01", transaction_qty=9))
    ) == (0, 1)
    assert collect_by_id(table.read(), "transaction_qty") == {
        "1_20250101": 9,
        "1_20250201": 1,
        "2_20250201": 1,
    }
    assert list_files(existing_path) == original_files
    assert table.expired_folders() == []


def test_compaction_merges_appends_and_preserves_rows(spark, table):
    table.append(make_sales_df(spark, sale(7, "2025-01-09")))
    before = collect_sorted_rows(table.read())
    assert (table.compact(), table.compact()) == (3, 0)
    assert len(table.folders()) == 2 and collect_sorted_rows(table.read()) == before


def test_compaction_partitions_adopted_files_unless_keep_adopted_is_set(
    spark, tmp_path, target
):
    existing_path = str(tmp_path / "existing")
    make_sales_df(spark, sale(1, "2025-01-01"), sale(1, "2025-02-01")).write.parquet(
        existing_path
    )
    table = StoredTable.create(spark, target, OPERATIONAL_TABLE, adopt=existing_path)
    assert (table.compact(keep_adopted=True), table.compact()) == (0, 2)
    assert list(collect_by_id(table.read(["2025-02-01"]), "store_id")) == ["1_20250201"]


def test_partition_grain_is_fixed_at_table_creation(spark, target, setting):
    setting(PARTITION_GRAIN_KEY, "day")
    StoredTable.create(spark, target, OPERATIONAL_TABLE)
    setting(PARTITION_GRAIN_KEY, "month")
    table = StoredTable(spark, target, OPERATIONAL_TABLE)
    table.append(make_sales_df(spark, sale(1, "2025-01-01"), sale(1, "2025-01-02")))
    assert [folder.rpartition("=")[2] for folder in table.folders()] == [
        "2025-01-01",
        "2025-01-02",
    ]


def test_materialized_writes_to_scratch_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(get_scratch_dir(spark)) and df.count() == 3
    assert not file.parent.exists() and Path(get_scratch_dir(spark)).exists()
