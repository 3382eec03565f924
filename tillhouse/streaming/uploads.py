"""Rebuild the snapshot star schema from a bucket that retains every version of an upload.

Spark's file source never reprocesses a path, so each upload must land in its own directory:

    <bucket>/object_name=transformed.csv/uploaded_at=2025-07-04 02%3A00%3A00/<any name>.csv

For uploads that overwrite the same path, schedule `plans.uploads.load_new_upload` instead.

The stream only discovers uploads. Each upload is then read in full, using each file's own header, so its
files can span multiple micro-batches and an invalid header cannot fail the query.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.columns import create_empty_df
from tillhouse.operators.joins import lookup
from tillhouse.plans.snapshot_loads import register_snapshot, replace_snapshot
from tillhouse.plans.uploads import (
    EXPECTED_OBJECT,
    validate_and_record_uploads,
    get_validation_results_table,
)
from tillhouse.quality.uploads import UPLOAD_KEY, parse_datetimes_or_fail
from tillhouse.schemas import TIMESTAMP_NTZ, TEXT, UPLOADED_SALES
from tillhouse.sources.csv_files import read_uploads
from tillhouse.sources.stars import SNAPSHOT_STAR, StoredStar
from tillhouse.storage import scratch_folder, written
from tillhouse.streaming.runs import (
    FILES_PER_BATCH,
    read_file_path_stream,
    start_foreach_batch_query,
)


def take_uploads(
    files: DataFrame, _batch_id: int, source: str, target: str, catalog: str | None
) -> None:
    """Validate the uploads that contain `files` and sync the star schema with the latest valid upload."""
    spark = files.sparkSession
    star = StoredStar(spark, target, SNAPSHOT_STAR)
    validation_table = get_validation_results_table(spark, target)
    with scratch_folder(spark) as temp_dir:
        uploads_df = written(files.distinct(), f"{temp_dir}/arrived")
        if upload_dirs := [
            f"{source}/{upload.folder}" for upload in uploads_df.collect()
        ]:
            sales_df = read_uploads(spark, source, upload_dirs, f"{temp_dir}/offered")
            validate_and_record_uploads(
                lookup(sales_df, uploads_df, ["folder"], "inner", small=True),
                validation_table,
            )
        latest_upload = (
            validation_table.read()
            .filter("upload_ok")
            .orderBy(desc("uploaded_at"))
            .first()
        )
        upload_version = (
            None
            if latest_upload is None
            else [latest_upload.folder, latest_upload.row_count]
        )
        if upload_version != star.facts.notes.get("upload"):
            sales_df = create_empty_df(spark, UPLOADED_SALES)
            if latest_upload is not None:
                sales_df = read_uploads(
                    spark,
                    source,
                    [f"{source}/{latest_upload.folder}"],
                    f"{temp_dir}/accepted",
                )
            replace_snapshot(
                star,
                written(parse_datetimes_or_fail(sales_df), f"{temp_dir}/sales"),
                upload=upload_version,
            )
    if catalog is not None:
        register_snapshot(star, catalog)


def stream_uploads(
    spark: SparkSession,
    source: str,
    target: str,
    object_name: str = EXPECTED_OBJECT,
    catalog: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that rebuilds the star schema from valid uploads named `object_name` in the `source` bucket.

    Any invalid row or header rejects the entire upload. An older upload never replaces a newer one.
    """
    StoredStar.ensure(spark, target, SNAPSHOT_STAR)
    files = read_file_path_stream(
        spark, source, files_per_batch, object_name=TEXT, uploaded_at=TIMESTAMP_NTZ
    )
    upload_dir = regexp_extract("path", "([^/]*/[^/]*)/[^/]*$", 1).alias("folder")
    matching_files_df = files.filter(col("object_name") == object_name).select(
        upload_dir, *UPLOAD_KEY
    )
    return start_foreach_batch_query(
        matching_files_df,
        partial(take_uploads, source=source, target=target, catalog=catalog),
        target,
        once,
    )
