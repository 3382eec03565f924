"""Streaming loads into the operational table, the star schema and the archives.

Each `stream_*` function starts a query. Its `foreachBatch` handler, if any, is defined directly above it.
The handlers reopen their target for every micro-batch and are idempotent, so batches can be replayed.
"""

from __future__ import annotations

from functools import partial
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, regexp_replace, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import EXPORT_DATE_FORMATS
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    to_operational_schema,
    deduplicate_lines,
    split_unkeyed,
)
from tillhouse.operators.sieves import deduplicate_with_bloom_filter
from tillhouse.plans.runs import get_source_name
from tillhouse.plans.star_loads import merge_sales
from tillhouse.schemas import DATE, RAW_EXPORT, RAW_SALES, SALES_FIELDS, derive_schema
from tillhouse.sources.raw_files import read_raw_files
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.stars import StoredStar
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import (
    OPERATIONAL_TABLE,
    insert_absent_into,
    upsert_newer_into,
)
from tillhouse.sources.text_files import MULTIPART_FILE_PATTERN
from tillhouse.storage import scratch_folder, scratch_store
from tillhouse.streaming.runs import (
    FILES_PER_BATCH,
    read_file_path_stream,
    start,
    start_foreach_batch_query,
)

MAX_FOLDERS_PER_PARTITION = 300

# Accept every date and time format that the point-of-sale (POS) systems produce.
POS_CLEANING_RULES = CleaningRules(
    date_formats=EXPORT_DATE_FORMATS, flexible_times=True
)


def _day_or_hash() -> Column:
    """Partition by sale date, hash-bucketing undated lines so that a batch does not have to scan all of them."""
    hash_bucket = F.hex(pmod(F.hash(*SALES_FIELDS), lit(16)))
    return coalesce(
        DEFAULT_RULES.day().cast("string"), concat(lit("none-"), hash_bucket)
    )


DISTINCT_LINES = TableLayout(
    RAW_SALES,
    SALES_FIELDS,
    partition=_day_or_hash,
    by_calendar=True,
    key_partition=_day_or_hash,
)


def _compact_if_needed(table: StoredTable) -> None:
    """Compact accumulated appends. The query must do this itself because it is the table's only writer."""
    table.compact(MAX_FOLDERS_PER_PARTITION, keep_adopted=True)


def upsert_lines(
    lines: DataFrame,
    _batch_id: int,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    source: str = "stream",
) -> None:
    """Clean raw lines, quarantine those without an ID, and upsert those that arrived after the stored version."""
    table = StoredTable(lines.sparkSession, target, OPERATIONAL_TABLE)
    with scratch_store(lines.sparkSession) as temp_store:
        sales_df, missing_id_df = split_unkeyed(
            deduplicate_lines(lines, rules=rules, store=temp_store)
        )
        set_aside(missing_id_df, target, source)
        upsert_newer_into(table, to_operational_schema(sales_df, traced=True))
    _compact_if_needed(table)


def stream_into_table(
    lines: DataFrame,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that upserts raw POS lines into the operational table. Lines may arrive out of order."""
    StoredTable.ensure(lines.sparkSession, target, OPERATIONAL_TABLE)
    return start_foreach_batch_query(
        lines, partial(upsert_lines, target=target, rules=rules), target, once
    )


def upsert_files(
    files: DataFrame, batch_id: int, source: str, target: str, rules: CleaningRules
) -> None:
    """Read each new export file in full, using its own header, and upsert its lines."""
    spark, path = files.sparkSession, col("path")
    export_path = when(
        path.rlike(f"/{MULTIPART_FILE_PATTERN}$"), regexp_replace(path, "/[^/]*$", "")
    ).otherwise(path)
    if paths := sorted({row[0] for row in files.select(export_path).collect()}):
        with scratch_folder(spark) as temp_dir:
            lines = read_raw_files(spark, source, only=paths, scratch=temp_dir).lines()
            upsert_lines(lines, batch_id, target, rules, get_source_name(spark, source))


def stream_till_export(
    spark: SparkSession,
    source: str,
    target: str,
    rules: CleaningRules = POS_CLEANING_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that loads POS export files from the `source` directory into the operational table.

    For each transaction, keep the last line from the file whose name sorts last, regardless of arrival order.
    """
    files = read_file_path_stream(spark, source, files_per_batch)
    StoredTable.ensure(spark, target, OPERATIONAL_TABLE)
    return start_foreach_batch_query(
        files,
        partial(upsert_files, source=source, target=target, rules=rules),
        target,
        once,
    )


def merge_into_star(sales: DataFrame, _batch_id: int, target: str) -> None:
    """Merge operational rows into the star schema."""
    star = StoredStar(sales.sparkSession, target)
    merge_sales(star, sales)
    for table in star.tables.values():
        _compact_if_needed(table)


def stream_into_star(
    sales: DataFrame, target: str, once: bool = False
) -> StreamingQuery:
    """Start a query that merges operational rows into the star schema. Dimension keys are stable across batches."""
    StoredStar.ensure(sales.sparkSession, target)
    return start_foreach_batch_query(
        sales, partial(merge_into_star, target=target), target, once
    )


def pass_new_lines(lines: DataFrame, _batch_id: int, target: str) -> None:
    """Append distinct lines that are not already stored. The target table serves as the deduplication state."""
    table = StoredTable(lines.sparkSession, target, DISTINCT_LINES)
    with scratch_store(lines.sparkSession) as temp_store:
        deduplicated_df = deduplicate_with_bloom_filter(
            lines.select(*SALES_FIELDS),
            SALES_FIELDS,
            methodcaller("distinct"),
            temp_store,
        )
        insert_absent_into(table, deduplicated_df)
    _compact_if_needed(table)


def stream_distinct_lines(
    lines: DataFrame, target: str, once: bool = False
) -> StreamingQuery:
    """Start a query that stores deduplicated raw lines, with no limit on how late a duplicate can arrive."""
    StoredTable.ensure(lines.sparkSession, target, DISTINCT_LINES)
    return start_foreach_batch_query(
        lines, partial(pass_new_lines, target=target), target, once
    )


def stream_into_archive(
    lines: DataFrame,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that appends all raw lines unchanged to Parquet, partitioned by `sale_date` (null if unparseable).

    Spark's file sink logs the files of each committed batch, which provides exactly-once semantics.
    """
    writer = lines.withColumn("sale_date", rules.day()).writeStream.format("parquet")
    return start(
        writer.partitionBy("sale_date").option("path", str(target)), target, once
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines committed by `stream_into_archive`."""
    return spark.read.schema(derive_schema(RAW_EXPORT, sale_date=DATE)).parquet(
        str(path)
    )
