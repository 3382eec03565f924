"""Load cursors (high-water marks) for the processed file, the operational table and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators import cursors
from tillhouse.operators.cleaning import DEFAULT_RULES
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.star import dates_with_facts
from tillhouse.queries.datasets import read_star, read_table

_NEXT_DAY_COLUMNS = ("loaded_through", "next_date", "next_sales_date")


def _read_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns_evaluated_once(
        read_table(spark, data_dir, "pos_export"),
        {"transaction_date": DEFAULT_RULES.day()},
    )


def _file_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return cursors.load_cursor(
        _read_export_dates(spark, data_dir),
        read_table(spark, data_dir, "processed_sales"),
    )


def _table_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "sales_data")
    return cursors.load_cursor(
        _read_export_dates(spark, data_dir), sales, cursors.DEFAULT_START
    )


def _star_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "sales_data")
    return cursors.load_cursor(
        sales, fact_date_join(spark, data_dir), cursors.DEFAULT_START
    )


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's last loaded date, next date to load and pending backlog."""
    cursor_builders = {
        "file": _file_cursor,
        "table": _table_cursor,
        "star": _star_cursor,
    }
    return union_by_name(
        *(
            build_cursor(spark, data_dir).select(lit(name).alias("target_name"), "*")
            for name, build_cursor in cursor_builders.items()
        )
    )


def next_date_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed file's next load date, or the export's first date if the file is empty."""
    return _file_cursor(spark, data_dir).select(*_NEXT_DAY_COLUMNS)


def next_date_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational table's next load date, or the default start date if the table is empty."""
    return _table_cursor(spark, data_dir).select(*_NEXT_DAY_COLUMNS)


def next_date_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's next load date, treating only dates that have facts as loaded."""
    return _star_cursor(spark, data_dir).select(*_NEXT_DAY_COLUMNS)


def caught_up_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the processed file is loaded through the export's last date."""
    return _file_cursor(spark, data_dir).select("next_date", "source_last", "caught_up")


def fact_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension rows referenced by the fact table."""
    return dates_with_facts(read_star(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the operational table."""
    return cursors.date_bounds(read_table(spark, data_dir, "sales_data"))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per calendar day from the operational table's earliest date to its latest."""
    return cursors.date_spine(date_bounds(spark, data_dir), "transaction_date")
