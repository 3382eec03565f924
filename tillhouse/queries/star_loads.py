"""Load and maintenance queries for the incremental and smart-key star schemas."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.filters import filter_date_range
from tillhouse.operators.star import denormalize_facts
from tillhouse.periods import DateRange
from tillhouse.plans import chains, star_loads, star_upkeep
from tillhouse.plans.smart_star import load_smart_star
from tillhouse.queries import staging
from tillhouse.queries.datasets import EXPORT_PERIOD, read_rules, read_table
from tillhouse.reports.star_reports import monthly_sales_by_location, count_table_rows
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.stars import FACT_TABLE, SMART_STAR, StoredStar
from tillhouse.sources.tables import StagedWrite, StoredTable


def backfill_star_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 15 September to 31 December 2024 in one batch and return all facts, denormalized."""
    sales_df = read_table(spark, data_dir, "sales_data")
    target = staging.stage_star(spark, data_dir).path
    star_loads.backfill_star_bulk(spark, sales_df, target, "2024-09-15", "2024-12-31")
    return denormalize_facts(StoredStar(spark, target).read())


def backfill_star_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 15 September to 31 October 2024 and return the load metrics for each day."""
    sales_df = read_table(spark, data_dir, "sales_data")
    target = staging.stage_star(spark, data_dir).path
    return star_loads.backfill_star_daily(
        spark, sales_df, target, "2024-09-15", "2024-10-31"
    )


def increment_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load and return the inserted facts."""
    star_before = staging.stage_star(spark, data_dir)
    star_loads.increment_star(
        spark, read_table(spark, data_dir, "sales_data"), star_before.path
    )
    star_after = StoredStar(spark, star_before.path)
    return denormalize_facts(
        star_after.read()._replace(
            fact_sales=star_after.facts.written_since(star_before.facts)
        )
    )


def catch_up_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new star schema incrementally and return its facts with the product dimension's price."""
    target = new_scratch_path(spark, "star")
    star_loads.catch_up_star(spark, read_table(spark, data_dir, "sales_data"), target)
    return denormalize_facts(StoredStar(spark, target).read(), "member_price")


def star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full operational table into the star schema and return the fact table."""
    star = staging.stage_star(spark, data_dir)
    star_loads.merge_table_into_star(
        spark, read_table(spark, data_dir, "sales_data"), star.path
    )
    return star.facts.reopened().read()


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted, rejected and inserted row counts for a September 2024 to January 2025 backfill."""
    sales_df = read_table(spark, data_dir, "sales_data")
    target = staging.stage_star(spark, data_dir).path
    report = star_loads.backfill_star_bulk(
        spark, sales_df, target, "2024-09-01", "2025-01-31"
    )
    counts = {
        "extracted": report.extracted,
        "rejected": report.rejected,
        "inserted": report.inserted,
    }
    return spark.range(1).select(
        *(lit(count).cast("long").alias(name) for name, count in counts.items())
    )


class _SimulatedFailure(Exception):
    """Failure injected to test recovery from an interrupted load."""


class _UnwritableTable(StoredTable):
    def stage(
        self, df: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> StagedWrite:
        raise _SimulatedFailure(self.path)


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed fact write and return row counts before the load, at the failure and after the rerun."""
    sales_df = read_table(spark, data_dir, "sales_data")
    star_before = staging.stage_star(spark, data_dir)
    failing_star = StoredStar(spark, star_before.path)
    failing_star.tables[FACT_TABLE] = _UnwritableTable(
        spark, star_before.facts.path, star_before.facts.layout
    )
    with suppress(_SimulatedFailure):
        star_loads.merge_sales(failing_star, sales_df)
    star_at_failure = StoredStar(spark, star_before.path)
    star_loads.merge_table_into_star(spark, sales_df, star_before.path)
    star_after = StoredStar(spark, star_before.path)
    return count_table_rows(
        rows_before=star_before.read(),
        rows_at_stop=star_at_failure.read(),
        rows_after=star_after.read(),
    )


def star_smart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new smart-key star schema with sales through November 2024, then all sales, and return its facts."""
    sales_df = read_table(spark, data_dir, "sales_data")
    target = new_scratch_path(spark, "smart-star")
    initial_period = DateRange(end=date(2024, 11, 30))
    load_smart_star(spark, filter_date_range(sales_df, initial_period), target)
    load_smart_star(spark, sales_df, target)
    return StoredStar(spark, target, SMART_STAR).facts.read()


def raw_to_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export into the operational table, then the star schema, and return monthly sales by location."""
    source = staging.stage_raw_export_files(spark, data_dir)
    rules = read_rules(spark, data_dir)
    table_path = staging.stage_operational_table(spark, data_dir).path
    target = staging.stage_star(spark, data_dir).path
    chains.raw_to_star(
        spark, source, table_path, target, EXPORT_PERIOD.start, EXPORT_PERIOD.end, rules
    )
    return monthly_sales_by_location(StoredStar(spark, target).read())


def _flag_changed_facts(
    fact_table: StoredTable, changed_df: DataFrame, flag_column: str
) -> DataFrame:
    """Return the current facts with a boolean `flag_column` marking the transactions in `changed_df`."""
    flags_df = changed_df.select("transaction_id", lit(True).alias(flag_column))
    return (
        fact_table.reopened()
        .read()
        .join(flags_df, "transaction_id", "left")
        .fillna(False, [flag_column])
    )


def star_restate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections from the operational table and return the fact table with restated rows flagged."""
    star = staging.stage_star(spark, data_dir)
    restated_df = star_upkeep.restate_star(
        spark, read_table(spark, data_dir, "sales_data"), star.path
    )
    return _flag_changed_facts(star.facts, restated_df, "restated")


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store and product dimensions and return the fact table with remapped rows flagged."""
    star = staging.stage_star(spark, data_dir)
    return _flag_changed_facts(
        star.facts, star_upkeep.merge_duplicate_members(spark, star.path), "repointed"
    )


def star_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema as one denormalized table for BI tools."""
    target = new_scratch_path(spark, "flat-extract")
    star_upkeep.write_flat_extract(
        spark, staging.stage_star(spark, data_dir).path, target
    )
    return StoredTable(spark, target, star_upkeep.FLAT_EXTRACT).read()
