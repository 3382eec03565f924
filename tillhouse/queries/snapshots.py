"""Queries for the warehouse's snapshot star schema and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.numbers import sum_money
from tillhouse.operators import snapshot
from tillhouse.operators.cleaning import get_latest_sales
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.star import DATES, TIMES, StarSchema
from tillhouse.plans import chains
from tillhouse.plans.snapshot_loads import rebuild_snapshot, register_snapshot
from tillhouse.plans.uploads import EXPECTED_OBJECT
from tillhouse.queries import staging
from tillhouse.queries.datasets import EXPORT_PERIOD, read_rules, read_table
from tillhouse.reports.star_reports import monthly_sales_by_store_id, count_table_rows
from tillhouse.runtime import checkpoint_rows, new_scratch_path
from tillhouse.schemas import PROCESSED_SALES
from tillhouse.sources.csv_files import CSV_OPTIONS
from tillhouse.sources.stars import SNAPSHOT_STAR, StoredStar


def _read_catalog_star(spark: SparkSession, catalog: str) -> StarSchema:
    return StarSchema(
        *(spark.table(f"{catalog}.{name}") for name in StarSchema._fields)
    )


def _read_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.validate_snapshot_rows(
        read_table(spark, data_dir, "processed_sales")
    ).passed


def star_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the processed file and return its fact table."""
    target, catalog = staging.new_warehouse_target(spark)
    rebuild_snapshot(
        spark, staging.stage_processed_csv_files(spark, data_dir), target, catalog
    )
    return spark.table(f"{catalog}.fact_sales")


def raw_to_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export into the warehouse via a processed file and return monthly sales per store."""
    source = staging.stage_raw_export_files(spark, data_dir)
    rules = read_rules(spark, data_dir)
    processed_path, (target, catalog) = new_scratch_path(
        spark, "processed"
    ), staging.new_warehouse_target(spark)
    chains.raw_to_snapshot(
        spark,
        source,
        processed_path,
        target,
        EXPORT_PERIOD.start,
        EXPORT_PERIOD.end,
        rules,
        catalog,
    )
    return monthly_sales_by_store_id(_read_catalog_star(spark, catalog))


def _summarize_stored_outputs(
    spark: SparkSession, processed_path: str, upload_path: str, catalog: str
) -> DataFrame:
    """Return one row with the record counts of both CSV paths and the star schema's row counts and revenue.

    The CSV records are counted with a plain CSV reader.
    """
    star = _read_catalog_star(spark, catalog)
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    dfs_by_metric = {
        "file_rows": reader.csv(processed_path, PROCESSED_SALES),
        "upload_rows": reader.csv(upload_path, PROCESSED_SALES),
        "fact_rows": star.fact_sales,
        **{
            f"{name}_rows": getattr(star, f"dim_{name}")
            for name in ("date", "time", "store", "product")
        },
    }
    agg_exprs = [count(name).alias(name) for name in dfs_by_metric]
    agg_exprs.insert(3, sum_money("total_amount").alias("revenue"))
    indicator_dfs = (
        df.select(lit(1).alias(name)) for name, df in dfs_by_metric.items()
    )
    return checkpoint_rows(
        union_by_name(*indicator_dfs, star.fact_sales.select("total_amount")).agg(
            *agg_exprs
        )
    )


def daily_upload_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily loads from the export to the warehouse via an upload, summarizing the outputs after each."""
    export_df = read_table(spark, data_dir, "pos_export")
    rules = read_rules(spark, data_dir)
    processed_path = staging.stage_processed_file(spark, data_dir).path
    landing_dir = new_scratch_path(spark, "landing")
    (target, catalog), run_summaries = staging.new_warehouse_target(spark), []
    for run_number in (1, 2, 3):
        report, _, _ = chains.daily_upload_to_warehouse(
            spark, export_df, processed_path, landing_dir, target, rules, catalog
        )
        loaded_date = lit(report.period and str(report.period.start)).cast("date")
        summary_df = _summarize_stored_outputs(
            spark, processed_path, f"{landing_dir}/{EXPECTED_OBJECT}", catalog
        )
        run_summaries.append(
            summary_df.select(
                lit(run_number).alias("round_no"), loaded_date.alias("day_loaded"), "*"
            )
        )
    return union_by_name(*run_summaries)


def truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, overwrite it with the processed sales, and return row counts per warehouse table."""
    target, catalog = staging.new_warehouse_target(spark)
    export_df = get_latest_sales(
        read_table(spark, data_dir, "pos_export"), rules=read_rules(spark, data_dir)
    )
    for sales_df in (export_df, read_table(spark, data_dir, "processed_sales")):
        rebuild_snapshot(spark, sales_df, target, catalog)
    return count_table_rows(row_count=_read_catalog_star(spark, catalog))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the missing tables in the catalog, then query them by name for monthly sales per store."""
    target, catalog = staging.new_warehouse_target(spark)
    rebuild_snapshot(spark, read_table(spark, data_dir, "processed_sales"), target)
    register_snapshot(StoredStar.ensure(spark, target, SNAPSHOT_STAR), catalog)
    return monthly_sales_by_store_id(_read_catalog_star(spark, catalog))


def snapshot_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot date dimension, with zero-based surrogate keys in chronological order."""
    return snapshot.ranked_dimension(_read_snapshot_rows(spark, data_dir), DATES)


def snapshot_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot time dimension, with zero-based surrogate keys ordered by time of day."""
    return snapshot.ranked_dimension(_read_snapshot_rows(spark, data_dir), TIMES)


def snapshot_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot store dimension from distinct pairs of store ID and location."""
    return snapshot.build_store_dimension(_read_snapshot_rows(spark, data_dir))


def snapshot_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot product dimension from distinct combinations of product ID, price and name."""
    return snapshot.build_product_dimension(_read_snapshot_rows(spark, data_dir))
