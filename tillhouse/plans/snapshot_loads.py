"""Full refresh of the warehouse's snapshot star schema."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.snapshot import validate_snapshot_rows, build_snapshot_star
from tillhouse.plans.runs import Source, get_source_name
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import PROCESSED_SALES
from tillhouse.sources.catalog import ensure_database, register_table
from tillhouse.sources.csv_files import read_typed_csv
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.stars import SNAPSHOT_STAR, StoredStar
from tillhouse.sources.targets import PROCESSED_FILE
from tillhouse.storage import materialized


def _read_processed_rows(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if CsvFolder.exists(spark, source):
        return CsvFolder(spark, source, PROCESSED_FILE).read()
    return read_typed_csv(spark, source, PROCESSED_SALES)


def replace_snapshot(
    star: StoredStar, rows: DataFrame, **notes: object
) -> dict[str, int]:
    """Overwrite all five tables with a star schema built from `rows` and return the row count per table.

    All five are staged and validated against their schemas before any is published. They share one
    `edition` ID, so readers can detect a rebuild that was interrupted between tables.
    """
    dfs_by_table = build_snapshot_star(rows)._asdict()
    writes = (partial(star.tables[name].stage, df) for name, df in dfs_by_table.items())
    staged_by_table = dict(zip(dfs_by_table, run_concurrently(star.spark, writes)))
    snapshot_id = uuid4().hex
    for name, staged in staged_by_table.items():
        star.tables[name].publish(staged, edition=snapshot_id, **notes)
    return {name: staged.row_count for name, staged in staged_by_table.items()}


def register_snapshot(star: StoredStar, catalog: str) -> None:
    """Register the current snapshot tables in the database `catalog`, creating the database and tables if needed."""
    ensure_database(star.spark, catalog, star.path)
    for name in SNAPSHOT_STAR:
        register_table(star.tables[name], catalog, name)


def rebuild_snapshot(
    spark: SparkSession, source: Source, target: str, catalog: str | None = None
) -> dict[str, int]:
    """Rebuild the snapshot from processed sales and return the row count per table and the `rejected` count.

    A source path may point to the target of a file load or to any comma-delimited files with a header.
    A value that does not match its column's type fails the job before any table is modified. If
    `catalog` is given, the five tables are registered in that database so they can be queried by name.
    """
    with materialized(_read_processed_rows(spark, source)) as sales_df:
        valid_df, invalid_df = validate_snapshot_rows(sales_df)
        star = StoredStar.ensure(spark, target, SNAPSHOT_STAR)
        write_rejects = partial(
            set_aside, invalid_df, star.path, get_source_name(spark, source)
        )
        row_counts, rejected_count = run_concurrently(
            spark, [partial(replace_snapshot, star, valid_df), write_rejects]
        )
    if catalog is not None:
        register_snapshot(star, catalog)
    return {**row_counts, "rejected": rejected_count}
