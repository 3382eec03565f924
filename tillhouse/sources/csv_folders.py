"""Targets stored as plain CSV files in a single directory, readable by any program.

    <target>/part-2025-01-01-00000.csv
    <target>/part-2025-01-02-00000.csv

Each file has a header, and reading the files in name order gives the layout's sort order. A load stages the changed
daily partitions, writes a rename log, and then renames the files into place. Interrupted renames are completed the
next time the directory is opened, so no job ever sees a partial load. Files are never deleted: each is replaced by
its next version, and obsolete files are truncated to their header.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import SparkSession

from tillhouse.sources.tables import Manifest, TableLayout, StagedWrite, Table
from tillhouse.storage import Folder

_LAYOUT_FILE = "_layout.json"
_LOADS_DIR = "_loads"
_RENAMES_FILE = "renames.json"
_PART_FILE_PATTERN = re.compile(r"part-(.+)-[0-9]{5,}\.csv")
_SINGLE_PARTITION = "all"


def is_commit_in_progress(spark: SparkSession, path: str) -> bool:
    """Return whether a load has started but not finished committing its files at `path`."""
    return bool(Folder(spark, path).names(f"{_LOADS_DIR}/*/{_RENAMES_FILE}"))


class CsvFolder(Table):
    """A directory of CSV files as of when it was opened, plus the changes made through this object.

    DataFrames read from it are invalidated by the next load.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        """Open a target. Raises `FileNotFoundError` if it is missing, or `FileExistsError` on unmanaged files."""
        folder, files = Folder(spark, path), {}
        if not self.exists(spark, path):
            raise FileNotFoundError(f"there is no CSV target at {path}")
        for pending_log in folder.sizes(f"{_LOADS_DIR}/*/{_RENAMES_FILE}"):
            _commit_renames(folder, pending_log)
        self._header = ",".join(layout.schema.names) + "\n"
        for name, size in folder.sizes("[!_.]*").items():
            if not (match := _PART_FILE_PATTERN.fullmatch(name)):
                raise FileExistsError(f"{path} holds {name}, which no load has written")
            if size > len(self._header):
                files.setdefault(
                    (
                        Manifest.UNPARTITIONED
                        if match[1] == _SINGLE_PARTITION
                        else match[1]
                    ),
                    [],
                ).append(name)
        super().__init__(
            spark,
            path,
            layout,
            replace(Manifest.parse(folder.read_text(_LAYOUT_FILE)), folders=files),
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether `path` is a CSV target, identified by its layout file."""
        return bool(Folder(spark, path).names(_LAYOUT_FILE))

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: TableLayout) -> CsvFolder:
        """Create an empty target. Raises `FileExistsError` if `path` is in use."""
        folder = Folder(spark, path)
        if folder.names("[!.]*"):
            raise FileExistsError(f"{path} holds files that no load has written")
        folder.create(_LAYOUT_FILE, Manifest.empty(spark, layout).text())
        return cls(spark, path, layout)

    def publish(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        **metadata: object,
    ) -> None:
        """Commit staged files, overwriting the partitions in `replacing` (all, if None) and appending to the rest."""
        old_files = self._contents.folders
        overwritten = self._labels(replacing)
        renames = {}
        files = {
            partition: names
            for partition, names in old_files.items()
            if partition not in overwritten
        }
        for partition, staged_dir in staged.folders.items():
            for staged_path in self._folder.sizes(f"{staged_dir}/part-*"):
                partition_name = (
                    _SINGLE_PARTITION
                    if partition == Manifest.UNPARTITIONED
                    else partition
                )
                renames[staged_path] = (
                    f"part-{partition_name}-{len(files.get(partition, [])):05d}.csv"
                )
                files[partition] = [*files.get(partition, []), renames[staged_path]]
        manifest = replace(
            self._contents.after(staged, overwritten, metadata), folders={}
        )
        obsolete = (
            name
            for partition, names in old_files.items()
            for name in names[len(files.get(partition, [])) :]
        )
        for name, text in {
            **dict.fromkeys(obsolete, self._header),
            _LAYOUT_FILE: manifest.text(),
        }.items():
            self._folder.create(staged_path := f"{staged.name}/next-{name}.tmp", text)
            renames[staged_path] = name
        self._folder.create(f"{staged.name}/{_RENAMES_FILE}", json.dumps(renames))
        _commit_renames(self._folder, f"{staged.name}/{_RENAMES_FILE}")
        self._folder.discard(staged.name)
        self._contents = replace(manifest, folders=files)

    def _load_prefix(self) -> str:
        return f"{_LOADS_DIR}/"


def _commit_renames(folder: Folder, log_path: str) -> None:
    """Apply a rename log: partitions in parallel, since object stores rename by copying, and the manifest last."""
    renames_by_partition = defaultdict(dict)
    for staged_path, name in json.loads(folder.read_text(log_path)).items():
        renames_by_partition[_PART_FILE_PATTERN.sub(r"\1", name)][staged_path] = name

    def rename_sequentially(renames: dict[str, str]) -> None:
        for staged_path, name in renames.items():
            if folder.has(staged_path):
                folder.rename(staged_path, name)

    manifest_renames = renames_by_partition.pop(_LAYOUT_FILE)
    with ThreadPoolExecutor() as pool:
        list(pool.map(rename_sequentially, renames_by_partition.values()))
    rename_sequentially(manifest_renames)
    folder.rename(log_path, f"{log_path}.done")
