"""Stage a data directory's tables, with their rows unchanged, in the formats the jobs read in production."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from math import ceil
from urllib.parse import urlparse
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.star import StarSchema
from tillhouse.quality.uploads import UPLOAD_KEY
from tillhouse.queries.datasets import TABLES, read_table, table_path
from tillhouse.runtime import new_scratch_path
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.database import Database
from tillhouse.sources.raw_files import RAW_DELIMITER
from tillhouse.sources.stars import StoredStar
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE, PROCESSED_FILE
from tillhouse.sources.text_files import LINE_KEY
from tillhouse.storage import Folder
from tillhouse.streaming.runs import read_file_stream

STREAM_BATCHES = 3


def stage_raw_export_files(spark: SparkSession, data_dir: str) -> str:
    """Write `pos_export` as semicolon-delimited files and return their directory."""
    path = new_scratch_path(spark, "raw-export")
    write_csv(
        read_table(spark, data_dir, "pos_export").select("row_seq", *SALES_FIELDS),
        path,
        RAW_DELIMITER,
    )
    return path


def stage_processed_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write `processed_sales` as comma-delimited files and return their directory."""
    path = new_scratch_path(spark, "processed-csv")
    write_csv(read_table(spark, data_dir, "processed_sales"), path)
    return path


def stage_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Rebuild text files from the lines in `landing_lines` or `export_lines`. Large files may span several parts."""
    path = new_scratch_path(spark, "files")
    lines_df = read_table(spark, data_dir, table).orderBy(*LINE_KEY)
    lines_df.select("file_name", "line_text").write.partitionBy("file_name").text(path)
    return path


def stage_upload_bucket(spark: SparkSession, data_dir: str) -> str:
    """Write `bucket_rows` as CSV files partitioned by upload and return the bucket path."""
    path = new_scratch_path(spark, "bucket")
    write_csv(
        read_table(spark, data_dir, "bucket_rows").hint("rebalance", *UPLOAD_KEY),
        path,
        ",",
        UPLOAD_KEY,
    )
    return path


def files_per_batch(spark: SparkSession, path: str, pattern: str = "part-*") -> int:
    """Return the per-trigger file limit that spreads the matching files over several micro-batches."""
    return max(ceil(len(Folder(spark, path).names(pattern)) / STREAM_BATCHES), 1)


def stage_file_stream(df: DataFrame, *order: str) -> DataFrame:
    """Write `df` as files range-partitioned by `order` and stream them back in approximately that order."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "deliveries")
    df.repartitionByRange(
        STREAM_BATCHES * spark.sparkContext.defaultParallelism, *order
    ).write.parquet(path)
    return read_file_stream(
        spark, path, df.schema, files_per_batch=files_per_batch(spark, path)
    )


def stage_operational_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create an operational table seeded with `sales_data`."""
    path = new_scratch_path(spark, "table")
    return StoredTable.create(
        spark, path, OPERATIONAL_TABLE, adopt=table_path(data_dir, "sales_data")
    )


def stage_processed_file(spark: SparkSession, data_dir: str) -> CsvFolder:
    """Create a processed file seeded with `processed_sales`."""
    csv_folder = CsvFolder.create(
        spark, new_scratch_path(spark, "processed"), PROCESSED_FILE
    )
    csv_folder.replace(read_table(spark, data_dir, "processed_sales"))
    return csv_folder


def stage_star(spark: SparkSession, data_dir: str) -> StoredStar:
    """Create a star schema seeded with `fact_sales` and its dimensions."""
    table_paths = {name: table_path(data_dir, name) for name in StarSchema._fields}
    return StoredStar.create(spark, new_scratch_path(spark, "star"), adopt=table_paths)


def new_warehouse_target(spark: SparkSession) -> tuple[str, str]:
    """Return a unique path and catalog database name for a snapshot star schema."""
    return new_scratch_path(spark, "warehouse"), f"warehouse_{uuid4().hex}"


@contextmanager
def embedded_database(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[Database]:
    """Yield an embedded Derby database loaded with the given tables, and shut it down on exit.

    Derby runs in the driver JVM without a server, so it only works in local mode.
    On a cluster, give the jobs a `Database` that the executors can reach.
    """
    jvm = spark._jvm
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    is_local_path = scratch_uri.scheme in ("", "file")
    url = (
        f"jdbc:derby:{scratch_uri.path}"
        if is_local_path
        else f"jdbc:derby:memory:{uuid4().hex}"
    )
    system_properties = jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    system_properties.putIfAbsent("derby.storage.pageCacheSize", "4000")
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        database = Database(spark, url, connections=4)
        for name in tables:
            key_columns = TABLES[name].names[:1]
            database.ensure_table(name, TABLES[name], key_columns)
            database.append(
                read_table(spark, data_dir, name).orderBy(*key_columns),
                name,
                key_columns,
            )
        yield database
    finally:
        # Derby reports a clean shutdown by raising an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
