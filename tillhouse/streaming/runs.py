"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BinaryType, DataType, StructType, TimestampType

from tillhouse.functions.text import split_fields
from tillhouse.schemas import LONG, SALES_FIELDS, TEXT, build_schema, derive_schema
from tillhouse.sources.csv_files import CSV_OPTIONS
from tillhouse.sources.raw_files import RAW_DELIMITER

TRIGGER_INTERVAL = "5 minutes"
FILES_PER_BATCH = 1000

_FILE_STATUS_TYPES = {"path": TEXT, "modificationTime": TimestampType(), "length": LONG}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read files arriving under `path` as a streaming DataFrame with the given `schema`.

    CSV files are semicolon-delimited. A record with too many fields is flagged in `fault`, with its raw text
    in `line_text`. Its sales columns are set to null to avoid misaligned values.
    """
    reader = spark.readStream.format(file_format).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if file_format != "csv":
        return reader.schema(schema).load(str(path))
    reader = reader.options(
        **CSV_OPTIONS,
        sep=RAW_DELIMITER,
        multiLine=True,
        columnNameOfCorruptRecord="line_text",
    )
    parse_error = when(
        size(split_fields(col("line_text"), RAW_DELIMITER)) > len(schema),
        "overlong_line",
    )
    sales_columns = {
        name: when(parse_error.isNull(), col(name)) for name in SALES_FIELDS
    }
    return (
        reader.schema(derive_schema(schema, line_text=TEXT))
        .load(str(path))
        .withColumns({"fault": parse_error, **sales_columns})
    )


def read_file_path_stream(
    spark: SparkSession, path: str, files_per_batch: int, **partition_types: DataType
) -> DataFrame:
    """Stream each new file's `path`, searching recursively or in the `name=value` directories of `partition_types`."""
    schema = build_schema(
        _FILE_STATUS_TYPES,
        **_FILE_STATUS_TYPES,
        content=BinaryType(),
        **partition_types,
    )
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": not partition_types,
    }
    return spark.readStream.load(str(path), "binaryFile", schema, **options).select(
        "path", *partition_types
    )


def start(writer: DataStreamWriter, target: str, once: bool) -> StreamingQuery:
    """Start a query that triggers every five minutes or, if `once` is set, processes the available data and stops.

    The checkpoint is stored under `target` so that it is always moved or reset together with the data.
    """
    trigger = {"availableNow": True} if once else {"processingTime": TRIGGER_INTERVAL}
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target: str,
    once: bool,
) -> StreamingQuery:
    """Start a query that calls `process_batch(df, batch_id)` per micro-batch. A restart may replay the last batch."""
    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        target,
        once,
    )
