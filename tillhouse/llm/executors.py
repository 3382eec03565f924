"""Distribute this library to executors and give Python tasks access to shared storage."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillhouse.runtime import new_scratch_path
from tillhouse.storage import Folder


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the session's executors, so that it need not be installed on them."""
    package_root = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_root.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_root.parent)),
                source_file.read_bytes(),
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    zip_name = f"{package_root.name}-{uuid4().hex}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / zip_name)


def create_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder with a URI that tasks can use. Raise `FileExistsError` if `path` is not empty."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    return Folder(spark, folder.uri())


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a seekable input file on a mounted disk, HDFS or an object store."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` once the write completes.

    A failed task leaves at most a hidden temporary file, and a task that runs twice produces a single output file.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
