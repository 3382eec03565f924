"""Queries that run each streaming job to completion, in several micro-batches, over a table staged as files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.operators.star import denormalize_facts
from tillhouse.plans.runs import read_operational_rows
from tillhouse.queries import staging
from tillhouse.queries.datasets import read_rules, read_table
from tillhouse.runtime import new_scratch_path
from tillhouse.schemas import SALE_ORDER
from tillhouse.sources.stars import SNAPSHOT_STAR, StoredStar
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming import feed_gaps, figures, loads, uploads


def _read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_file_stream(
        read_table(spark, data_dir, "pos_export"), "row_seq"
    )


def _read_operational_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_file_stream(
        read_table(spark, data_dir, "sales_data"), *SALE_ORDER
    )


def stream_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw export stream into the operational table and return the table."""
    raw_stream = _read_raw_stream(spark, data_dir)
    target = staging.stage_operational_table(spark, data_dir).path
    loads.stream_into_table(
        raw_stream, target, read_rules(spark, data_dir), once=True
    ).awaitTermination()
    return read_operational_rows(spark, target)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream semicolon-delimited files into a new operational table and return the table."""
    source = staging.stage_raw_export_files(spark, data_dir)
    target = new_scratch_path(spark, "table")
    rules = read_rules(spark, data_dir)
    batch_size = staging.files_per_batch(spark, source)
    loads.stream_till_export(
        spark, source, target, rules, batch_size, once=True
    ).awaitTermination()
    return read_operational_rows(spark, target)


def stream_till_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream native POS export files into the operational table and return the table."""
    source = staging.stage_text_files(spark, data_dir, "export_lines")
    target = staging.stage_operational_table(spark, data_dir).path
    batch_size = staging.files_per_batch(spark, source, "*/p*")
    rules = replace(
        loads.POS_CLEANING_RULES, locations=read_table(spark, data_dir, "location_map")
    )
    loads.stream_till_export(
        spark, source, target, rules, batch_size, once=True
    ).awaitTermination()
    return read_operational_rows(spark, target)


def stream_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the operational table into the star schema and return all facts, denormalized."""
    target = staging.stage_star(spark, data_dir).path
    loads.stream_into_star(
        _read_operational_stream(spark, data_dir), target, once=True
    ).awaitTermination()
    return denormalize_facts(StoredStar(spark, target).read())


def stream_file_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads and return the warehouse fact table, which reflects the latest valid upload."""
    bucket, (target, catalog) = staging.stage_upload_bucket(
        spark, data_dir
    ), staging.new_warehouse_target(spark)
    batch_size = staging.files_per_batch(spark, bucket, "*/*/part-*")
    uploads.stream_uploads(
        spark, bucket, target, catalog=catalog, files_per_batch=batch_size, once=True
    ).awaitTermination()
    return StoredStar(spark, target, SNAPSHOT_STAR).facts.read()


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw export into an archive and return the line count and `row_seq` range per sale date."""
    target = new_scratch_path(spark, "archive")
    loads.stream_into_archive(
        _read_raw_stream(spark, data_dir), target, once=True
    ).awaitTermination()
    grouped_by_date = loads.read_archive(spark, target).groupBy("sale_date")
    return grouped_by_date.agg(
        count("*").alias("line_count"),
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export stream and return the distinct lines."""
    target = new_scratch_path(spark, "distinct-lines")
    loads.stream_distinct_lines(
        _read_raw_stream(spark, data_dir), target, once=True
    ).awaitTermination()
    return StoredTable(spark, target, loads.DISTINCT_LINES).read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of operational rows into hourly sales per store."""
    target = new_scratch_path(spark, "hourly-figures")
    figures.stream_hourly_figures(
        _read_operational_stream(spark, data_dir), target, once=True
    ).awaitTermination()
    return StoredTable(spark, target, figures.HOURLY_METRICS).read()


def stream_corrected_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw export stream into daily totals per category, with corrections replacing earlier lines."""
    target = new_scratch_path(spark, "category-totals")
    figures.stream_category_totals(
        _read_raw_stream(spark, data_dir), target, once=True
    ).awaitTermination()
    return StoredTable(spark, target, figures.CATEGORY_TOTALS).read()


def stream_store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-store feed gaps longer than a day in the raw export stream."""
    target = new_scratch_path(spark, "feed-gaps")
    feed_gaps.stream_feed_gaps(
        _read_raw_stream(spark, data_dir), target, once=True
    ).awaitTermination()
    return StoredTable(spark, target, feed_gaps.FEED_GAPS).read()
