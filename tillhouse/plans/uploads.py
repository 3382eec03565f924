"""Jobs that upload the processed file daily under a fixed object name and ingest it into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType

from tillhouse.operators.snapshot import validate_snapshot_rows
from tillhouse.plans.runs import get_source_name
from tillhouse.plans.snapshot_loads import register_snapshot, replace_snapshot
from tillhouse.quality.uploads import (
    UPLOAD_CHECKS,
    UPLOAD_KEY,
    check_uploads,
    parse_datetimes_or_fail,
)
from tillhouse.schemas import PROCESSED_SALES, TEXT, derive_schema
from tillhouse.sources.csv_files import read_uploads
from tillhouse.sources.csv_folders import CsvFolder, is_commit_in_progress
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.stars import SNAPSHOT_STAR, StoredStar
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import PROCESSED_FILE, upsert_into
from tillhouse.storage import Folder, materialized, scratch_folder, written

# The object name whose upload triggers a warehouse rebuild.
EXPECTED_OBJECT = "transformed.csv"

UPLOAD = TableLayout(PROCESSED_SALES, file_format="csv")
_VALIDATION_RESULTS = TableLayout(
    derive_schema(UPLOAD_CHECKS, folder=TEXT, headers_ok=BooleanType()),
    key=(*UPLOAD_KEY, "column_name"),
)

_log = logging.getLogger(__name__)


def upload_processed_file(
    spark: SparkSession, source: str, target: str, object_name: str = EXPECTED_OBJECT
) -> dict[str, int]:
    """Overwrite the upload in the `target` folder with the processed rows that pass warehouse validation.

    Invalid rows are written to the processed file's rejects. Returns the `uploaded` and `rejected` counts.
    """
    with materialized(CsvFolder(spark, source, PROCESSED_FILE).read()) as sales_df:
        valid_df, invalid_df = validate_snapshot_rows(sales_df)
        rejected_count = set_aside(invalid_df, source, get_source_name(spark, source))
        uploaded_count = CsvFolder.ensure(
            spark, f"{target}/{object_name}", UPLOAD
        ).replace(valid_df)
    return {"uploaded": uploaded_count, "rejected": rejected_count}


def get_validation_results_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of `check_uploads` results for all uploads submitted to the star schema at `target`."""
    return StoredTable.ensure(spark, f"{target}/uploads", _VALIDATION_RESULTS)


def validate_and_record_uploads(
    uploads_df: DataFrame, results_table: StoredTable
) -> bool:
    """Validate uploads read by `read_uploads`, store the results, and return whether all are valid.

    An upload whose files have mismatched headers did not come from a single write, so it is also rejected.
    """
    checks_df = check_uploads(uploads_df, [*UPLOAD_KEY, "folder", "headers_ok"])
    with materialized(
        checks_df.withColumn("upload_ok", expr("upload_ok AND headers_ok"))
    ) as results_df:
        upsert_into(results_table, results_df)
        if first_failure := results_df.filter("NOT upload_ok").first():
            _log.warning(
                "refused the upload %s; all faults are listed in %s",
                first_failure.folder,
                results_table.path,
            )
    return first_failure is None


def _get_file_version(spark: SparkSession, path: str) -> Row:
    """Return the last modified time of any non-empty files at `path` and a hash (`mark`) that changes on each write."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        "length > 0"
    )
    return files_df.selectExpr(
        "string(max(modificationTime)) AS uploaded_at",
        "bit_xor(xxhash64(path, length, modificationTime)) AS mark",
    ).first()


def load_new_upload(
    spark: SparkSession,
    source: str,
    target: str,
    object_name: str = EXPECTED_OBJECT,
    catalog: str | None = None,
) -> dict[str, object]:
    """Rebuild the snapshot star schema if `object_name` in the `source` folder has been modified since the last run.

    The upload is a file or a folder of files; other names are ignored. The result's `upload` status is 'absent',
    'unchanged', 'incomplete' (write in progress), 'refused' (see `get_validation_results_table`) or 'loaded'.
    Only 'loaded' modifies the star schema, in which case the result also includes the row count per table.
    """
    landing_folder = Folder(spark, source)
    path = f"{source}/{object_name}"
    landing_folder.require()
    star = StoredStar.ensure(spark, target, SNAPSHOT_STAR)
    results_table = get_validation_results_table(spark, target)
    if (
        not landing_folder.has(object_name)
        or (version := _get_file_version(spark, path)).uploaded_at is None
    ):
        return {"upload": "absent"}
    if version.mark == results_table.notes.get("settled"):
        return {"upload": "unchanged"}
    metadata_cols = {
        "object_name": lit(object_name),
        "uploaded_at": lit(version.uploaded_at),
        "folder": lit(path),
    }
    with scratch_folder(spark) as scratch:
        upload_df = written(
            read_uploads(spark, path, scratch=scratch).withColumns(metadata_cols),
            f"{scratch}/rows",
        )
        if (
            is_commit_in_progress(spark, path)
            or _get_file_version(spark, path) != version
        ):
            return {"upload": "incomplete"}
        row_counts = (
            replace_snapshot(star, parse_datetimes_or_fail(upload_df))
            if validate_and_record_uploads(upload_df, results_table)
            else {}
        )
    if catalog is not None:
        register_snapshot(star, catalog)
    results_table.annotate(settled=version.mark)
    return {"upload": "loaded" if row_counts else "refused", **row_counts}
