"""Schemas and readers for the tables in a data directory: sources, and targets populated by earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.cleaning import CleaningRules
from tillhouse.operators.star import StarSchema
from tillhouse.periods import DateRange
from tillhouse.schemas import LONG, TIMESTAMP_NTZ, TEXT, build_schema, get_column_types

TABLES = {
    "pos_export": schemas.RAW_EXPORT,
    "landing_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "export_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "bucket_rows": build_schema(
        object_name=TEXT,
        uploaded_at=TIMESTAMP_NTZ,
        **get_column_types(schemas.UPLOADED_SALES),
    ),
    "location_map": build_schema(raw_location=TEXT, mapped_location=TEXT),
    "processed_sales": schemas.PROCESSED_SALES,
    "sales_data": schemas.OPERATIONAL_SALES,
    "dim_date": schemas.DIM_DATE,
    "dim_time": schemas.DIM_TIME,
    "dim_store": schemas.DIM_STORE,
    "dim_product": schemas.DIM_PRODUCT,
    "fact_sales": schemas.FACT_SALES,
}

# The six months covered by the raw export, and the subrange loaded by table backfills.
EXPORT_PERIOD = DateRange.parse("2025-01-01", "2025-06-30")
BACKFILL_PERIOD = DateRange.parse("2025-01-10", "2025-06-30")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the five tables of the incrementally loaded star schema."""
    return StarSchema(
        *(read_table(spark, data_dir, table_name) for table_name in StarSchema._fields)
    )


def read_rules(
    spark: SparkSession, data_dir: str, flexible_times: bool = False
) -> CleaningRules:
    """Build the cleaning rules using the location name mappings in `location_map`."""
    return CleaningRules(
        read_table(spark, data_dir, "location_map"), flexible_times=flexible_times
    )
