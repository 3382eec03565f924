"""Tests for JDBC reads and writes against an embedded database. For other dialects, only the SQL text is checked."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import pytest

from tests.samples import collect_by_id, collect_sorted_rows, sale, make_sales_df
from tillhouse.operators.star import flatten
from tillhouse.plans import star_loads
from tillhouse.queries.staging import embedded_database
from tillhouse.schemas import DIM_STORE, DIM_TIME, OPERATIONAL_SALES, derive_schema
from tillhouse.sources.database import Database
from tillhouse.sources.dialects import DIALECTS, Dialect
from tillhouse.sources.stars import DatabaseStar


@pytest.fixture
def database(spark, tmp_path):
    with embedded_database(spark, str(tmp_path)) as empty_database:
        yield empty_database


def stored(database: Database, table: str = "sales"):
    return database.read(table, split_by="transaction_date")


def table_names(database: Database) -> set[str]:
    tables_df = database._reader(
        query="SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
    ).load()
    return {name for (name,) in tables_df.collect()}


def test_upsert_handles_nulls_long_strings_and_empty_batches(spark, database):
    long_text = " Mixed Case 🎁 " * 400
    database.ensure_table("sales", OPERATIONAL_SALES)
    database.append(
        make_sales_df(spark, sale(1, "2025-01-01"), sale(2, "2025-01-01")), "sales"
    )
    batch_df = make_sales_df(
        spark,
        sale(1, "2025-01-01", product_detail=None),
        sale(2, "2025-01-01", product_detail=long_text),
    )
    assert (
        database.upsert(batch_df, "sales"),
        database.upsert(batch_df.limit(0), "sales"),
    ) == (2, 0)
    assert collect_by_id(stored(database), "product_detail") == {
        "1_20250101": None,
        "2_20250101": long_text,
    }


def test_paged_insert_writes_all_new_rows_and_skips_existing_rows(spark, database):
    database.ensure_table("sales", OPERATIONAL_SALES)
    database.append(
        make_sales_df(spark, sale(0, "2025-01-01", transaction_qty=9)), "sales"
    )
    batch_df = make_sales_df(
        spark, *(sale(number, "2025-01-01") for number in range(8))
    )
    assert [
        database.insert_absent(batch_df, "sales", page_rows=3) for _ in range(2)
    ] == [7, 0]
    assert (
        list(collect_by_id(stored(database), "transaction_qty").values())
        == [9] + [1] * 7
    )


def test_retry_does_not_duplicate_rows_committed_by_lost_executor(
    spark, database, monkeypatch
):
    original_insert = Database._insert
    seen_tables = set()

    def insert_after_partial_commit(self, rows, table, page_rows):
        if table not in seen_tables:
            seen_tables.add(table)
            original_insert(self, rows.limit(2), table, page_rows)
        original_insert(self, rows, table, page_rows)

    monkeypatch.setattr(Database, "_insert", insert_after_partial_commit)
    database.ensure_table("sales", OPERATIONAL_SALES)
    first_df, second_df = (
        make_sales_df(spark, *(sale(n, day) for n in range(5)))
        for day in ("2025-01-01", "2025-01-02")
    )
    assert (
        database.insert_absent(first_df, "sales"),
        database.upsert(second_df, "sales"),
    ) == (5, 5)
    assert collect_sorted_rows(stored(database)) == collect_sorted_rows(
        first_df.union(second_df)
    )
    database.ensure_table("appended", OPERATIONAL_SALES)
    database.append(first_df, "appended")
    assert collect_sorted_rows(stored(database, "appended")) == collect_sorted_rows(
        first_df
    )


def test_daily_load_does_not_fetch_fact_table_columns(spark, database, measured):
    star = DatabaseStar(database)
    star_loads.increment_star(
        spark,
        make_sales_df(spark, *(sale(number, "2025-01-01") for number in range(2000))),
        star,
    )
    daily_df = make_sales_df(
        spark, sale(1, "2025-01-02"), sale(2, "2025-01-02", transaction_id="7_20250101")
    )
    with measured() as metrics:
        assert star_loads.increment_star(spark, daily_df, star).inserted == 1
        report_df = star_loads.backfill_star_daily(
            spark, daily_df, star, "2025-01-02", "2025-01-02"
        )
        assert collect_sorted_rows(report_df, "already_stored", "inserted") == [(2, 0)]
    assert metrics.read < 200


def test_connections_upsert_disjoint_key_ranges_concurrently(
    spark, database, monkeypatch
):
    insert_template = "INSERT INTO {table} ({columns}) SELECT {values} FROM {stage} s WHERE {selection}"
    database._dialect = replace(
        database._dialect, upsert_templates=(insert_template,), merges_in_parallel=True
    )
    original_upsert = Dialect.upsert
    barrier = Barrier(database.connections, timeout=60)

    def upsert_after_barrier(*args):
        barrier.wait()
        return original_upsert(*args)

    monkeypatch.setattr(Dialect, "upsert", upsert_after_barrier)
    database.ensure_table("sales", OPERATIONAL_SALES)
    batch_df = make_sales_df(
        spark,
        *(sale(number, "2025-01-01") for number in range(6 * database.connections)),
    )
    database.upsert(batch_df, "sales", chunk_rows=3)
    assert collect_sorted_rows(stored(database)) == collect_sorted_rows(batch_df)


def test_long_key_is_not_truncated(spark, database):
    database.ensure_table("sales", OPERATIONAL_SALES)
    database.upsert(
        make_sales_df(spark, sale(1, "2025-01-01", transaction_id="7" * 700)), "sales"
    )
    assert list(collect_by_id(stored(database), "store_id")) == ["7" * 700]


def test_unsupported_dialect_raises(spark):
    with pytest.raises(ValueError, match="mysql, postgresql, derby"):
        Database(spark, "jdbc:other://host/shop")


def test_mysql_statements():
    dialect = DIALECTS["mysql"]
    assert dialect.create_table("shop.s`t", DIM_STORE, ["store_id"]) == (
        "CREATE TABLE `shop`.`s``t` (`store_id` BIGINT NOT NULL, `store_location` LONGTEXT, PRIMARY KEY (`store_id`))"
    )
    assert dialect.upsert("t", "stage", ["id", "qty"], ["id"], "n < 5") == [
        "INSERT INTO `t` (`id`, `qty`) SELECT s.`id`, s.`qty` FROM `stage` s WHERE n < 5 "
        "ON DUPLICATE KEY UPDATE `qty` = s.`qty`"
    ]


def test_postgresql_statements():
    assert DIALECTS["postgresql"].upsert(
        "t", "stage", ["id", "qty"], ["id"], "n < 5"
    ) == [
        'INSERT INTO "t" ("id", "qty") SELECT s."id", s."qty" FROM "stage" s WHERE n < 5 '
        'ON CONFLICT ("id") DO UPDATE SET "qty" = EXCLUDED."qty"'
    ]
