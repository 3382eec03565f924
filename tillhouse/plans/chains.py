"""Pipelines that load the raw export into a star schema, each as a single job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillhouse.plans.file_loads import backfill_files, increment_files
from tillhouse.plans.runs import LoadReport, Source
from tillhouse.plans.snapshot_loads import rebuild_snapshot
from tillhouse.plans.star_loads import merge_table_into_star
from tillhouse.plans.table_loads import backfill_table
from tillhouse.plans.uploads import load_new_upload, upload_processed_file


def raw_to_star(
    spark: SparkSession,
    source: Source,
    via: str,
    target: str,
    start: str | date,
    end: str | date,
    rules: CleaningRules = DEFAULT_RULES,
) -> tuple[LoadReport, LoadReport]:
    """Upsert a date range into the operational table at `via`, then merge that table into the star schema."""
    return backfill_table(spark, source, via, start, end, rules), merge_table_into_star(
        spark, via, target
    )


def raw_to_snapshot(
    spark: SparkSession,
    source: Source,
    via: str,
    target: str,
    start: str | date,
    end: str | date,
    rules: CleaningRules = DEFAULT_RULES,
    catalog: str | None = None,
) -> tuple[LoadReport, dict[str, int]]:
    """Backfill the processed file at `via`, then rebuild the snapshot star schema from it."""
    return backfill_files(spark, source, via, start, end, rules), rebuild_snapshot(
        spark, via, target, catalog
    )


def daily_upload_to_warehouse(
    spark: SparkSession,
    source: Source,
    via: str,
    landing: str,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    catalog: str | None = None,
) -> tuple[LoadReport, dict[str, int], dict[str, object]]:
    """Load the next day into the processed file at `via`, upload it to `landing`, and rebuild the star schema.

    The three steps share state only through these directories, so they can also be scheduled independently.
    """
    return (
        increment_files(spark, source, via, rules),
        upload_processed_file(spark, via, landing),
        load_new_upload(spark, landing, target, catalog=catalog),
    )
