"""Register stored tables in the Spark catalog for use by SQL and dashboard tools."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.sources.tables import StoredTable
from tillhouse.storage import Folder


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_location(spark: SparkSession, path: str) -> str:
    uri = Folder(spark, path).uri()
    return "'" + uri.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the catalog database if it does not exist, located at the existing directory `path`."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_location(spark, path)}"
    )


def register_table(table: StoredTable, database: str, table_name: str) -> None:
    """Register a full-refresh table as an external catalog table, or update its location if already registered.

    A table that has never been loaded is first written empty, so that it has a location.
    """
    spark = table.spark
    identifier = _quote_identifier(database, table_name)
    if not table.folders():
        table.replace(table.read())
    (data_dir,) = table.folders()
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in table.layout.schema
    )
    location = _quote_location(spark, data_dir)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier} ({columns_ddl}) USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
