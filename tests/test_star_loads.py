"""Test incremental star schema merges, restarts and repairs, and snapshot star schema rebuilds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.samples import (
    HEADER,
    collect_by_id,
    make_df,
    sort_rows,
    collect_sorted_rows,
    sale,
    make_sales_df,
    write_export,
)
from tillhouse.operators.cursors import DAILY
from tillhouse.operators.star import flatten, normalize_date_time
from tillhouse.plans import chains, star_loads, star_upkeep
from tillhouse.plans.snapshot_loads import rebuild_snapshot, replace_snapshot
from tillhouse.plans.uploads import load_new_upload, get_validation_results_table
from tillhouse.quality.reconciliation import audit_star
from tillhouse.queries import relational, snapshots
from tillhouse.sources.rejects import read_rejects
from tillhouse.sources.stars import INCREMENTAL_STAR, SNAPSHOT_STAR, StoredStar
from tillhouse.sources.tables import StoredTable


def read_star_rows(
    spark, path: str, layouts=INCREMENTAL_STAR
) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(df)
        for name, df in StoredStar(spark, path, layouts).read()._asdict().items()
    }


def seed_star_schema(spark, path: str, **tables: list[tuple]) -> None:
    star = StoredStar.create(spark, path)
    for name, rows in tables.items():
        star.tables[name].append(make_df(spark, rows, INCREMENTAL_STAR[name].schema))


@pytest.fixture
def three_days(spark):
    return make_sales_df(
        spark,
        sale(1, "2025-01-01", unit_price=None),
        sale(1, "2025-01-02", transaction_qty=None),
        sale(1, "2025-01-03", store_location=None, transaction_time=30000),
        sale(
            2,
            "2025-01-03",
            store_location=None,
            product_detail="House Lg",
            transaction_time=30001,
        ),
    )


def test_raw_to_star_loads_sample_export_and_is_idempotent(spark, tmp_path, target):
    args = (
        spark,
        write_export(tmp_path),
        str(tmp_path / "table"),
        target,
        "2025-01-01",
        "2025-01-04",
    )
    _, report = chains.raw_to_star(*args)
    star = read_star_rows(spark, target)
    assert (report.extracted, report.rejected, report.inserted) == (6, 1, 5)
    assert [len(rows) for rows in star.values()] == [3, 4, 4, 4, 5]
    assert sum(fact[-1] for fact in star["fact_sales"]) == Decimal("428.25")
    assert star["dim_date"][0] == (1, date(2025, 1, 1), 1, 1, 2025, "Wednesday")
    assert star["dim_time"][1] == (2, "07:06:11", 7, 6, 11)
    assert star["dim_product"][0] == (
        1,
        Decimal("45.00"),
        "Coffee",
        "Filter",
        "House Rg",
    )
    assert collect_sorted_rows(read_rejects(spark, target), "reasons") == [
        ("bad_time",)
    ]
    chains.raw_to_star(*args)
    assert read_star_rows(spark, target) == star


@pytest.mark.parametrize("table", ["dim_product", "fact_sales"])
def test_daily_increments_match_bulk_load_after_crash(
    spark, tmp_path, three_days, crash_at, table
):
    daily_path = str(tmp_path / "daily")
    bulk_path = str(tmp_path / "bulk")
    with crash_at(table):
        star_loads.increment_star(spark, three_days, daily_path)
    reports = star_loads.catch_up_star(spark, three_days, daily_path, DAILY)
    star_loads.backfill_star_bulk(
        spark, three_days, bulk_path, "2025-01-01", "2025-01-03"
    )
    assert [
        (report.period.start.day, report.rejected, report.inserted)
        for report in reports
    ] == [(1, 0, 1), (3, 1, 2)]
    assert read_star_rows(spark, daily_path) == read_star_rows(spark, bulk_path)
    assert [
        price for _, price, *_ in read_star_rows(spark, bulk_path)["dim_product"]
    ] == [None, Decimal(45)]


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(spark, target):
    seed_star_schema(
        spark,
        target,
        dim_store=[(4, "Quay"), (2, "Quay")],
        fact_sales=[("old", 1, 1, 5, 1, 1, None)],
    )
    batch_df = make_sales_df(
        spark, sale(1, "2025-01-01", store_location="Quay"), sale(2, "2025-01-01")
    )
    star_loads.merge_table_into_star(spark, batch_df, target)
    facts_df = flatten(StoredStar(spark, target).read())
    assert collect_by_id(facts_df, "store_id") == {
        "old": 5,
        "1_20250101": 2,
        "2_20250101": 6,
    }
    assert collect_by_id(facts_df, "transaction_date")["old"] is None


def test_backfill_of_empty_or_reversed_range_is_noop(spark, target, three_days):
    assert (
        star_loads.backfill_star_bulk(
            spark, three_days, target, "2030-01-01", "2030-12-31"
        ).extracted
        == 0
    )
    assert (
        star_loads.backfill_star_daily(
            spark, three_days, target, "2025-01-03", "2025-01-01"
        ).count()
        == 0
    )
    assert {table.version for table in StoredStar(spark, target).tables.values()} == {1}


@pytest.mark.parametrize(
    "backfill", [star_loads.backfill_star_bulk, star_loads.backfill_star_daily]
)
def test_backfill_rejects_non_iso_dates(spark, target, three_days, backfill):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        backfill(spark, three_days, target, "01/01/2025", "2025-01-03")


def test_incremental_load_raises_on_missing_dimension_table(spark, target, three_days):
    StoredTable.create(spark, f"{target}/fact_sales", INCREMENTAL_STAR["fact_sales"])
    with pytest.raises(FileNotFoundError, match="dim_"):
        star_loads.increment_star(spark, three_days, target)


def test_daily_backfill_reports_corrupt_partition_and_continues(
    spark, tmp_path, target, three_days
):
    source = tmp_path / "source"
    three_days.write.partitionBy("transaction_date").parquet(str(source))
    valid_df = spark.read.parquet(str(source))
    (source / "transaction_date=2025-01-01" / "part-damaged.parquet").write_text(
        "corrupted for the test"
    )
    corrupt_df = spark.read.schema(valid_df.schema).parquet(str(source))

    def run_backfill(df) -> list[tuple]:
        report_df = star_loads.backfill_star_daily(
            spark, df, target, "2025-01-01", "2025-01-04"
        )
        return [row[1:6] for row in collect_sorted_rows(report_df)]

    empty_day = ("empty", 0, 0, 0, 0)
    assert run_backfill(corrupt_df) == [
        ("failed", 0, 0, 0, 0),
        ("loaded", 1, 1, 0, 0),
        ("loaded", 2, 0, 0, 2),
        empty_day,
    ]
    assert run_backfill(valid_df) == [
        ("loaded", 1, 0, 0, 1),
        ("loaded", 1, 1, 0, 0),
        ("loaded", 2, 0, 2, 0),
        empty_day,
    ]


def test_failed_fact_write_preserves_counts_and_records_reject_once(
    spark, target, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(StoredStar, "add_facts", raise_disk_full)
    sales_df = make_sales_df(
        spark, sale(1, "2025-01-01"), sale(2, "2025-01-01", transaction_qty=None)
    )
    report_df = star_loads.backfill_star_daily(
        spark, sales_df, target, "2025-01-01", "2025-01-03"
    )
    assert collect_sorted_rows(report_df)[0][1:] == ("failed", 2, 1, 0, 0, 0)
    assert collect_sorted_rows(read_rejects(spark, target), "reasons") == [
        ("bad_quantity",)
    ]


def test_incremental_load_skips_older_facts_and_unchanged_dimensions(
    spark, target, measured
):
    star_loads.increment_star(
        spark,
        make_sales_df(spark, *(sale(i, "2025-01-01") for i in range(2000))),
        target,
    )
    before = StoredStar(spark, target)
    with measured() as metrics:
        assert (
            star_loads.increment_star(
                spark, make_sales_df(spark, sale(1, "2025-01-02")), target
            ).inserted
            == 1
        )
    changed_tables = {
        name
        for name, table in before.tables.items()
        if table.reopened().version != table.version
    }
    assert (
        changed_tables == {"dim_date", "fact_sales"}
        and metrics.read < 100
        and metrics.jobs <= 20
    )


def test_large_and_small_dimension_strategies_produce_same_star(
    spark, tmp_path, target, three_days, setting, monkeypatch
):
    star_loads.catch_up_star(spark, three_days, target, DAILY)
    setting("spark.tillhouse.broadcastBytes", -1)
    monkeypatch.setattr(star_loads, "_ROWS_FOR_ONE_TASK", 0)
    star_loads.catch_up_star(spark, three_days, str(tmp_path / "large"), DAILY)
    assert read_star_rows(spark, str(tmp_path / "large")) == read_star_rows(
        spark, target
    )


def test_merge_skips_existing_facts_and_restatement_is_idempotent(spark, target):
    star_loads.merge_table_into_star(
        spark, make_sales_df(spark, sale(1, "2025-01-01")), target
    )
    corrected_df = make_sales_df(
        spark, sale(1, "2025-01-01", transaction_qty=2, unit_price=Decimal(50))
    )
    assert star_loads.merge_table_into_star(spark, corrected_df, target).inserted == 0
    assert [
        star_upkeep.restate_star(spark, corrected_df, target).count() for _ in range(2)
    ] == [1, 0]
    assert [
        star_upkeep.refresh_product_prices(spark, corrected_df, target).count()
        for _ in range(2)
    ] == [1, 0]
    star = read_star_rows(spark, target)
    assert star["fact_sales"] == [("1_20250101", 1, 1, 1, 1, 2, Decimal(100))]
    assert star["dim_product"] == [(1, Decimal(50), "Coffee", "Filter", "House Rg")]


@pytest.mark.parametrize("table", ["fact_sales", "dim_store"])
def test_interrupted_dimension_deduplication_leaves_no_orphaned_facts(
    spark, target, crash_at, table
):
    facts = [(f"{store}_20250101", 1, 1, store, 1, 1, None) for store in (1, 2, 3, 4)]
    seed_star_schema(
        spark,
        target,
        dim_store=[(1, None), (2, "Quay"), (3, None), (4, "Quay")],
        fact_sales=facts,
    )
    with crash_at(table):
        star_upkeep.merge_duplicate_members(spark, target)
    audit_df = audit_star(StoredStar(spark, target).read()).filter(
        "dimension_name = 'dim_store'"
    )
    assert collect_sorted_rows(audit_df, "member_rows", "orphan_facts") == [(4, 0)]
    star_upkeep.merge_duplicate_members(spark, target)
    star = read_star_rows(spark, target)
    assert star["dim_store"] == [(1, None), (2, "Quay")]
    assert [fact[3] for fact in star["fact_sales"]] == [1, 2, 1, 2]


def test_snapshot_is_fully_replaced_and_registered_in_catalog(spark, tmp_path):
    source = write_export(tmp_path)
    target = str(tmp_path / "the shop's warehouse")
    _, row_counts = chains.raw_to_snapshot(
        spark,
        source,
        str(tmp_path / "processed"),
        target,
        "2025-01-01",
        "2025-01-04",
        catalog="shop",
    )
    assert row_counts == {
        "dim_date": 3,
        "dim_time": 4,
        "dim_store": 4,
        "dim_product": 5,
        "fact_sales": 5,
        "rejected": 1,
    }
    weekdays = collect_sorted_rows(spark.table("shop.dim_date"), "date_id", "weekday")
    assert weekdays == [(0, "Wednesday"), (1, "Thursday"), (2, "Saturday")]
    assert [row.product_id for row in spark.table("shop.dim_product").collect()] == [
        32,
        32,
        57,
        71,
        71,
    ]

    rebuild_snapshot(
        spark,
        normalize_date_time(make_sales_df(spark, sale(1, "2030-01-01"))),
        target,
        catalog="shop",
    )
    assert collect_sorted_rows(spark.table("shop.fact_sales")) == [
        ("1_20300101", 0, 0, 9, 32, 1.0, Decimal(45))
    ]
    assert spark.table("shop.dim_date").count() == 1


def test_failure_in_one_snapshot_table_leaves_all_tables_unchanged(spark, target):
    rebuild_snapshot(
        spark, normalize_date_time(make_sales_df(spark, sale(1, "2025-01-01"))), target
    )
    before = read_star_rows(spark, target, SNAPSHOT_STAR)
    null_quantity_df = normalize_date_time(
        make_sales_df(spark, sale(1, "2030-01-01", transaction_qty=None))
    )
    with pytest.raises(SparkRuntimeException, match="transaction_qty"):
        replace_snapshot(StoredStar(spark, target, SNAPSHOT_STAR), null_quantity_df)
    assert read_star_rows(spark, target, SNAPSHOT_STAR) == before


def make_processed_csv(
    *line_numbers: int, day: str = "2025-01-05", quantity: str = "1"
) -> str:
    rows = (
        f"{number}_20250105,{day},08:00:00,{quantity},9,Quay,32,45.00,,,"
        for number in line_numbers
    )
    return "\n".join([HEADER.replace(";", ","), *rows, ""])


def test_file_with_invalid_types_fails_and_leaves_snapshot_unchanged(
    spark, tmp_path, target
):
    rebuild_snapshot(spark, write_export(tmp_path, make_processed_csv(1)), target)
    before = read_star_rows(spark, target, SNAPSHOT_STAR)
    for invalid_field in ({"day": "05/01/2025"}, {"day": "2025"}, {"quantity": "two"}):
        with pytest.raises(
            SparkRuntimeException, match=next(iter(invalid_field.values()))
        ):
            rebuild_snapshot(
                spark,
                write_export(tmp_path, make_processed_csv(2, **invalid_field)),
                target,
            )
    assert read_star_rows(spark, target, SNAPSHOT_STAR) == before


def test_partially_replaced_snapshot_is_unreadable_until_rerun(spark, target, crash_at):
    first_df, second_df = (
        normalize_date_time(make_sales_df(spark, sale(1, day)))
        for day in ("2025-01-01", "2030-01-01")
    )
    rebuild_snapshot(spark, first_df, target)
    with crash_at("fact_sales"):
        rebuild_snapshot(spark, second_df, target)
    with pytest.raises(RuntimeError, match="not finished"):
        read_star_rows(spark, target, SNAPSHOT_STAR)
    rebuild_snapshot(spark, second_df, target)
    assert (
        read_star_rows(spark, target, SNAPSHOT_STAR)["fact_sales"][0][0] == "1_20300101"
    )


def test_each_upload_with_same_filename_is_loaded_or_rejected_once(
    spark, tmp_path, target
):
    def run_upload(
        content: str | None = None, filename: str = "transformed.csv"
    ) -> tuple[str, int]:
        if content is not None:
            write_export(tmp_path / "landing", content, filename)
        status = load_new_upload(spark, str(tmp_path / "landing"), target)["upload"]
        return (
            status,
            StoredStar(spark, target, SNAPSHOT_STAR).read().fact_sales.count(),
        )

    assert run_upload(make_processed_csv(1), "Transformed.csv") == ("absent", 0)
    for content, expected_status in [
        (make_processed_csv(1), "loaded"),
        (make_processed_csv(1), "loaded"),
        (make_processed_csv(2, 3, day="2025"), "refused"),
        ("id,day\n", "refused"),
    ]:
        assert [run_upload(content), run_upload()] == [
            (expected_status, 1),
            ("unchanged", 1),
        ]
    assert run_upload(make_processed_csv(2, 3)) == ("loaded", 2)
    assert (
        get_validation_results_table(spark, target)
        .read()
        .filter("NOT upload_ok")
        .select("uploaded_at")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        relational.sort_dimension,
        snapshots.snapshot_dim_store,
        snapshots.snapshot_dim_product,
    ],
)
def test_dimension_is_sorted_by_id(spark, sample_dir, many_tasks, query):
    ids = [row[:1] for row in query(spark, sample_dir).collect()]
    assert len(set(ids)) > 50 and ids == sort_rows(ids)
