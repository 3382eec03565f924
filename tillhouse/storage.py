"""Scratch tables and file operations that Spark does not provide, for any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import get_scratch_dir

_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


class Folder:
    """A folder on a local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(self._settings)
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def require(self) -> None:
        """Raise `FileNotFoundError` unless the path exists or is a glob with at least one match."""
        if not self._file_system.globStatus(self._hadoop_path(self.path)):
            raise FileNotFoundError(f"{self.path} does not exist")

    def uri(self) -> str:
        """Return the fully qualified URI of the path, which must exist."""
        self.require()
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob under this folder, in path order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._file_system.exists(self._hadoop_path(self / name))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each glob match, keyed and ordered by relative path."""
        depth = pattern.count("/") + 1
        entries = (
            (match.getPath().toString().split("/")[-depth:], match.getLen())
            for match in self._matches(pattern)
        )
        return {"/".join(parts): size for parts, size in entries}

    def hidden_files(self) -> list[str]:
        """Recursively list the entries Spark ignores due to a `_` or `.` prefix, excluding writer metadata."""
        hidden, glob_prefix = [], ""
        while self._matches(f"{glob_prefix}*"):
            hidden += self.sizes(f"{glob_prefix}[_.]*")
            glob_prefix += "[!_.]*/"
        return [
            name
            for name in hidden
            if not _METADATA_FILE_PATTERN.fullmatch(name.rpartition("/")[2])
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def create(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file. Raise `FileExistsError` if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target_path.getParent(), f".draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self / name} has been written by another run")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, overwriting the destination if it exists."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if not self._file_system.exists(target) and self._file_system.rename(
            source, target
        ):
            return
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._settings
        )
        context.rename(source, target, options)

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it so that `discard` can delete it later."""
        self._own.add(name := prefix + uuid4().hex[:16])
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path. Only names generated by this instance's `new_name` can be deleted."""
        self._own.remove(name)
        self._file_system.delete(self._hadoop_path(self / name), True)

    def _matches(self, pattern: str) -> list:
        return self._file_system.globStatus(self._hadoop_path(self / pattern)) or []


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared scratch directory and delete it on exit."""
    scratch_root = Folder(spark, get_scratch_dir(spark))
    name = scratch_root.new_name("scratch-")
    try:
        yield scratch_root / name
    finally:
        scratch_root.discard(name)


def written(rows: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet folder and read them back. Unlike a checkpoint, this gives Spark size statistics."""
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as Parquet in the shared scratch directory until the context exits.

    Unlike a checkpoint, this allows column pruning and frees storage deterministically, which
    matters for streaming jobs. DataFrames derived from the result are invalid after exit.
    """
    with scratch_folder(rows.sparkSession) as folder:
        yield written(rows, folder)


@contextmanager
def scratch_store(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes any number of DataFrames until the context exits; see `materialized`."""
    with scratch_folder(spark) as folder:
        yield lambda rows: written(rows, f"{folder}/{uuid4().hex}")
