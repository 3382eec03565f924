"""Quarantine for rejected rows, stored alongside the load's target for review.

The table is append-only and keyed by a hash of each reject's source and content. A load therefore cannot remove
another load's rejects, and reruns or overlapping date ranges do not create duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from tillhouse.operators.columns import to_json_record, create_empty_df
from tillhouse.schemas import TEXT, build_schema
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import get_new_rows
from tillhouse.storage import Folder

REJECTS = TableLayout(
    build_schema(["source"], source=TEXT, reasons=TEXT, record=TEXT, digest=TEXT),
    key=("digest",),
)

_MAX_APPENDS = 100


def _rejects_path(target: str) -> str:
    return f"{target}/_rejected"


def set_aside(rejected: DataFrame, target: str | None, source: str) -> int:
    """Quarantine rows with their `reasons` and a JSON `record`, which defaults to all their other columns.

    Returns the input row count, including rows already stored. If `target` is None, rows are only counted.
    """
    if target is None:
        return rejected.count()
    record = (
        col("record")
        if "record" in rejected.columns
        else to_json_record(rejected.drop("reasons").columns)
    )
    records_df = rejected.select(
        lit(source).alias("source"), "reasons", record.alias("record")
    )
    records_df = records_df.withColumn(
        "digest", sha2(to_json_record(records_df.columns), 256)
    )
    table = StoredTable.ensure(rejected.sparkSession, _rejects_path(target), REJECTS)
    if not table.folders():
        return table.append(records_df)
    batch_stats = table.arrivals(records_df)
    if batch_stats.sizes:
        table.append(get_new_rows(table, records_df, batch_stats))
        table.compact(_MAX_APPENDS)
    return sum(batch_stats.sizes.values())


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    """Read the `source`, `reasons` and `record` of the rows quarantined for `target`."""
    Folder(spark, target).require()
    if not StoredTable.exists(spark, _rejects_path(target)):
        return create_empty_df(spark, REJECTS.schema).drop("digest")
    return StoredTable(spark, _rejects_path(target), REJECTS).read().drop("digest")
