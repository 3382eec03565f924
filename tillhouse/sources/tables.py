"""Partitioned target tables, including a Parquet implementation with atomic commits.

Spark cannot update plain files in place, and overwriting several partitions is not atomic. A load
therefore writes only the changed partitions to a new folder, then commits a manifest that lists the
current folders:

    <table>/data/00000002-1f0c9a7e5d3b4c21/part=2025-01-31/part-00000-....parquet
    <table>/versions/00000002.json

A load that fails before committing leaves the table unchanged, and a DataFrame read before a load keeps
its snapshot. Committed files are never overwritten or deleted; `expired_folders` lists what a
retention policy may delete. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from math import ceil
from typing import ClassVar, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    from_json,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.operators.columns import create_empty_df, enforce_schema
from tillhouse.operators.filters import exclude_date_range
from tillhouse.operators.joins import get_broadcast_threshold, estimate_row_bytes
from tillhouse.operators.ordering import nulls_last
from tillhouse.periods import ONE_DAY, DateRange
from tillhouse.sources.csv_files import CSV_OPTIONS
from tillhouse.storage import Folder

PARTITION_GRAIN_KEY = "spark.tillhouse.partitionGrain"
ROWS_PER_FILE_KEY = "spark.tillhouse.rowsPerFile"

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "undated"
_DATE_TEXT_LENGTH = {"month": 7, "day": 10}

# Loads into at most this many partitions skip the shuffle and let every task write to all of them.
_PARTITIONS_PER_TASK = 8

_FILES_PER_SORT = 2


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key, partitioning, sort order and file format.

    Attributes:
        key: The primary key columns, if any.
        partition: Builds the partition expression.
        by_calendar: Whether the partition value is a date, truncated to month or day according to
            `spark.tillhouse.partitionGrain` at table creation.
        key_partition: Derives the expected value of `partition` from the key alone. Key lookups then
            scan only that partition and those known to contain exceptions.
        order: The columns that define the global sort order across files, nulls last.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    by_calendar: bool = False
    key_partition: Callable[[], Column] | None = None
    order: tuple[str, ...] = ()
    file_format: str = "parquet"


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to the folder `name` but not yet committed to the table.

    `exceptions` holds (actual partition, key-derived partition) pairs for rows where the two differ.
    """

    name: str
    folders: dict[str, str]
    row_count: int
    exceptions: Collection[tuple[str, str]] = ()


class BatchStats(NamedTuple):
    """A batch's row counts per key-derived partition, and whether its keys are small enough to broadcast."""

    sizes: dict[str, int]
    small: bool


@dataclass(frozen=True)
class Manifest:
    """Maps each partition to its data folders and to any other partitions derived from its rows' keys."""

    UNPARTITIONED: ClassVar[str] = "*"

    number: int
    grain: str
    columns: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    exceptions: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    @classmethod
    def empty(cls, spark: SparkSession, layout: TableLayout) -> Manifest:
        """Return the initial manifest for a new table."""
        grain = spark.conf.get(PARTITION_GRAIN_KEY, "day")
        if grain not in _DATE_TEXT_LENGTH:
            raise ValueError(
                f"{PARTITION_GRAIN_KEY} must be month or day, not {grain!r}"
            )
        return cls(1, grain, layout.schema.simpleString())

    @classmethod
    def parse(cls, text: str) -> Manifest:
        """Deserialize a manifest from JSON."""
        return cls(**json.loads(text))

    def text(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(asdict(self), sort_keys=True)

    def after(
        self, staged: StagedWrite, dropped: Collection[str], notes: Mapping[str, object]
    ) -> Manifest:
        """Return the next manifest version, with the `dropped` partitions removed and the staged rows added."""
        folders, exceptions = (
            {label: names for label, names in by_label.items() if label not in dropped}
            for by_label in (self.folders, self.exceptions)
        )
        for label, name in staged.folders.items():
            folders[label] = [*folders.get(label, []), name]
        for label, key_partition in staged.exceptions:
            exceptions[label] = sorted({*exceptions.get(label, []), key_partition})
        return Manifest(
            self.number + 1,
            self.grain,
            self.columns,
            folders,
            exceptions,
            {**self.notes, **notes},
        )


class Table(ABC):
    """A snapshot of a target table taken when it was opened, plus any changes made through this instance."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, manifest: Manifest
    ) -> None:
        if manifest.columns != layout.schema.simpleString():
            raise ValueError(
                f"{path} is another kind of table, with the columns {manifest.columns}"
            )
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self._folder = Folder(spark, path)
        self._contents = manifest

    @staticmethod
    @abstractmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table of this type exists at `path`."""

    @classmethod
    @abstractmethod
    def create(cls, spark: SparkSession, path: str, layout: TableLayout) -> Self:
        """Create an empty table."""

    @abstractmethod
    def publish(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        **notes: object,
    ) -> None:
        """Drop the partitions in `replacing` (all if None) and commit the staged rows."""

    @abstractmethod
    def _load_prefix(self) -> str:
        """Return the folder name prefix for the next load."""

    @classmethod
    def ensure(cls, spark: SparkSession, path: str, layout: TableLayout) -> Self:
        """Open the table, creating an empty one if it does not exist."""
        return (
            cls(spark, path, layout)
            if cls.exists(spark, path)
            else cls.create(spark, path, layout)
        )

    @property
    def version(self) -> int:
        """The table version, which increases with every commit."""
        return self._contents.number

    @property
    def notes(self) -> dict[str, object]:
        """Small metadata values that loads have committed with their rows."""
        return dict(self._contents.notes)

    def reopened(self) -> Self:
        """Return the latest snapshot of the table, including changes made by other jobs."""
        return type(self)(self.spark, self.path, self.layout)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data paths in table order, optionally only those that may contain `partitions`."""
        partition_folders = self._contents.folders
        names = [
            name
            for label in sorted(self._labels(partitions))
            for name in partition_folders[label]
        ]
        return [
            name if _is_external_path(name) else self._folder / name for name in names
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those that `replace` would overwrite for the same `partitions`."""
        return self._read(self.folders(partitions))

    def read_latest(self) -> DataFrame:
        """Read the partitions that may contain the highest partition value."""
        return self.read(
            [
                max(
                    self._contents.folders.keys() - {_NULL_PARTITION},
                    default=_NULL_PARTITION,
                )
            ]
        )

    def read_outside(self, period: DateRange) -> DataFrame:
        """Read a date-partitioned table excluding rows in `period`, pruning the partitions it fully covers."""
        return exclude_date_range(
            self.read(self._labels(None) - self.partitions_within(period)), period
        )

    def read_near(self, key_partitions: Collection[str]) -> DataFrame:
        """Read the partitions that may contain keys mapping to any of `key_partitions`."""
        if self.layout.key_partition is None:
            return self.read()
        requested = set(key_partitions)
        return self.read(
            requested
            | {
                label
                for label, derived in self._contents.exceptions.items()
                if requested & set(derived)
            }
        )

    def partitions_for(self, values: Iterable[object]) -> set[str]:
        """Map values of the layout's partition expression to partition labels."""
        return set(map(self._label, values))

    def partitions_between(self, start: object, end: object) -> set[str]:
        """Return the partitions that may contain values from `start` to `end`, inclusive."""
        low, high = self._label(start), self._label(end)
        return {
            low,
            *(label for label in self._contents.folders if low <= label <= high),
        }

    def partitions_within(self, period: DateRange) -> set[str]:
        """Return the partitions fully covered by `period`, or none if adopted files could contain any date."""
        if not period.day_count or Manifest.UNPARTITIONED in self._contents.folders:
            return set()
        adjacent_dates = (
            max(period.start, date.min + ONE_DAY) - ONE_DAY,
            min(period.end, date.max - ONE_DAY) + ONE_DAY,
        )
        return self.partitions_between(period.start, period.end) - self.partitions_for(
            adjacent_dates
        )

    def partition(self) -> Column:
        """Return the expression for a row's partition label."""
        return self._label_column(self.layout.partition)

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per target partition."""
        return dict(df.groupBy(self.partition()).count().collect())

    def arrivals(self, batch: DataFrame) -> BatchStats:
        """Count a batch's rows per key-derived partition and check whether its keys can be broadcast."""
        grouped = batch.groupBy(self._label_column(self.layout.key_partition))
        stats = grouped.agg(
            F.count("*"), F.sum(estimate_row_bytes(batch.select(*self.layout.key)))
        ).collect()
        can_broadcast = sum(size for _, _, size in stats) <= get_broadcast_threshold(
            batch
        )
        return BatchStats({label: count for label, count, _ in stats}, can_broadcast)

    def stage(
        self, df: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> StagedWrite:
        """Validate `df` against the schema and write it to a new folder that is not yet visible to readers.

        The number of write tasks per partition scales with `sizes`, the estimated row count of each partition.
        Without it, or for a sorted layout with few or skewed partitions, range partitioning samples the data,
        which evaluates `df` twice.
        """
        layout = self.layout
        name = self._folder.new_name(self._load_prefix())
        partition_by = [] if layout.partition is None else [_PARTITION_COLUMN]
        sort_columns = [*partition_by, *nulls_last(layout.order)]
        rows_per_file = int(self.spark.conf.get(ROWS_PER_FILE_KEY, "1000000"))
        df = enforce_schema(df, layout.schema)
        metrics = [F.count("*").alias("row_count")]
        if partition_by:
            df = df.withColumn(_PARTITION_COLUMN, self.partition())
        if layout.key_partition not in (None, layout.partition):
            key_partition = self._label_column(layout.key_partition)
            mismatch = when(
                col(_PARTITION_COLUMN) != key_partition,
                array(_PARTITION_COLUMN, key_partition),
            )
            metrics.append(collect_set(mismatch).alias("exceptions"))

        if (
            layout.order
            and partition_by
            and sizes
            and self._evenly_spread(sizes, rows_per_file)
        ):
            df = df.repartition(
                self._writer_count(sizes, rows_per_file), _PARTITION_COLUMN
            )
        elif layout.order:
            df = df.repartitionByRange(*sort_columns)
        elif partition_by:
            df = self._gather(df, sizes, rows_per_file)
        observation = Observation()
        df = df.observe(observation, *metrics)
        if layout.order:
            df = df.sortWithinPartitions(*sort_columns)
        writer = df.write.format(layout.file_format).options(
            **self._options(), maxRecordsPerFile=rows_per_file
        )
        writer.partitionBy(*partition_by).save(self._folder / name)

        children = self._folder.names(f"{name}/{_PARTITION_COLUMN}=*")
        folders = {
            unquote(child.removeprefix(f"{_PARTITION_COLUMN}=")): f"{name}/{child}"
            for child in children
        }
        return StagedWrite(
            name,
            folders if partition_by else {Manifest.UNPARTITIONED: name},
            **observation.get,
        )

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, **notes: object
    ) -> int:
        """Overwrite the rows of `read(partitions)` with `df` and return the number of rows written."""
        staged = self.stage(df)
        self.publish(staged, partitions, **notes)
        return staged.row_count

    def append(self, df: DataFrame, sizes: Mapping[str, int] | None = None) -> int:
        """Append `df` and return the number of rows written. Empty input leaves the table unchanged."""
        staged = self.stage(df, sizes)
        if staged.row_count:
            self.publish(staged, ())
        else:
            self._folder.discard(staged.name)
        return staged.row_count

    def _gather(
        self, df: DataFrame, sizes: Mapping[str, int] | None, rows_per_file: int
    ) -> DataFrame:
        """Repartition by target partition if needed, salting large ones into groups of about one file."""
        row_hash = xxhash64(*self.layout.key or self.layout.schema.names)
        if sizes is None:
            return df.repartitionByRange(_PARTITION_COLUMN, row_hash)
        if len(sizes) <= _PARTITIONS_PER_TASK:
            return df
        file_counts = json.dumps(
            {
                label: ceil(size / rows_per_file)
                for label, size in sizes.items()
                if size > rows_per_file
            }
        )
        num_buckets = coalesce(
            from_json(lit(file_counts), "map<string, long>")[col(_PARTITION_COLUMN)],
            lit(1),
        )
        return df.repartition(
            self._writer_count(sizes, rows_per_file),
            _PARTITION_COLUMN,
            pmod(row_hash, num_buckets),
        )

    def _writer_count(self, sizes: Mapping[str, int], rows_per_file: int) -> int:
        return max(
            self.spark.sparkContext.defaultParallelism,
            ceil(sum(sizes.values()) / rows_per_file),
        )

    def _evenly_spread(self, sizes: Mapping[str, int], rows_per_file: int) -> bool:
        """Return whether each partition is small enough, in absolute and relative terms, for one task to sort."""
        rows_per_task = sum(sizes.values()) / max(
            self.spark.sparkContext.defaultParallelism, _PARTITIONS_PER_TASK
        )
        return max(sizes.values()) <= min(
            rows_per_task, _FILES_PER_SORT * rows_per_file
        )

    def _labels(self, partitions: Collection[str] | None) -> set[str]:
        """Resolve `partitions` to existing labels, including unpartitioned files, which may contain any row."""
        existing = set(self._contents.folders)
        if partitions is None:
            return existing
        return existing & {*partitions, Manifest.UNPARTITIONED} if partitions else set()

    def _label(self, value: object) -> str:
        if value is None:
            return _NULL_PARTITION
        return (
            str(value)[: _DATE_TEXT_LENGTH[self._contents.grain]]
            if self.layout.by_calendar
            else str(value)
        )

    def _label_column(self, partition_fn: Callable[[], Column] | None) -> Column:
        if partition_fn is None:
            return lit(Manifest.UNPARTITIONED)
        label = partition_fn().cast("string")
        if self.layout.by_calendar:
            label = substring(label, 1, _DATE_TEXT_LENGTH[self._contents.grain])
        return coalesce(label, lit(_NULL_PARTITION))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.layout.schema)
        reader = self.spark.read.format(self.layout.file_format).schema(
            self.layout.schema
        )
        return reader.options(**self._options()).load(folders)

    def _options(self) -> dict[str, str]:
        """Return I/O options. CSV files allow multiline fields (one read task each) and are `.tmp` until committed."""
        return (
            {**CSV_OPTIONS, "multiLine": "true", "extension": "tmp"}
            if self.layout.file_format == "csv"
            else {}
        )


class StoredTable(Table):
    """A Parquet table whose current files are listed in the latest manifest under `versions`."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        """Open an existing table, or raise `FileNotFoundError`."""
        folder = Folder(spark, path)
        latest = folder.last_name("versions/*.json")
        if latest is None:
            raise FileNotFoundError(f"there is no table at {path}")
        super().__init__(
            spark, path, layout, Manifest.parse(folder.read_text(f"versions/{latest}"))
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at `path`."""
        return Folder(spark, path).last_name("versions/*.json") is not None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        adopt: str | None = None,
    ) -> StoredTable:
        """Create a table, optionally registering the external files at `adopt` as its initial data.

        Adopted files are not copied or modified, and must remain in place. The first load that replaces
        rows rewrites all of their data into the table's own partitions, as does `compact`.

        Raises:
            FileExistsError: If `path` is in use, so a corrupt table is never treated as an empty one.
        """
        folder = Folder(spark, path)
        manifest = Manifest.empty(spark, layout)
        if set(folder.names("*")) - {"versions"}:
            raise FileExistsError(f"{path} holds files but no readable table")
        if adopt is not None:
            manifest = replace(
                manifest, folders={Manifest.UNPARTITIONED: [Folder(spark, adopt).uri()]}
            )
        _write_version(folder, manifest)
        return cls(spark, path, layout)

    def written_since(self, snapshot: StoredTable) -> DataFrame:
        """Read the rows appended or rewritten since an earlier `snapshot` of the same table."""
        return self._read(sorted(set(self.folders()) - set(snapshot.folders())))

    def appended(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the new rows, read back from storage."""
        previous_folders = set(self.folders())
        self.append(df)
        return self._read(sorted(set(self.folders()) - previous_folders))

    def publish(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        **notes: object,
    ) -> None:
        """Atomically drop the partitions in `replacing` (all if None) and commit the staged rows."""
        manifest = self._contents.after(staged, self._labels(replacing), notes)
        _write_version(self._folder, manifest)
        self._contents = manifest

    def annotate(self, **notes: object) -> None:
        """Commit metadata without changing any rows."""
        self.publish(StagedWrite("", {}, 0), (), **notes)

    def compact(self, max_folders: int = 1, keep_adopted: bool = False) -> int:
        """Compact adopted files and partitions with over `max_folders` folders; return the rewritten row count.

        With `keep_adopted`, adopted files alone do not trigger a rewrite.
        """
        to_compact = [
            label
            for label, names in self._contents.folders.items()
            if len(names) > max_folders
            or (_is_external_path(names[0]) and not keep_adopted)
        ]
        return self.replace(self.read(to_compact), to_compact) if to_compact else 0

    def expired_folders(self) -> list[str]:
        """Return the folders from earlier or failed loads that the current version does not reference."""
        referenced = {
            name for names in self._contents.folders.values() for name in names
        }
        expired = []
        for load in self._folder.names("data/*"):
            if int(load.partition("-")[0]) <= self.version:
                children = self._folder.names(f"data/{load}/{_PARTITION_COLUMN}=*")
                expired += [f"data/{load}/{child}" for child in children] or [
                    f"data/{load}"
                ]
        return [self._folder / name for name in expired if name not in referenced]

    def _load_prefix(self) -> str:
        return f"data/{self.version + 1:08d}-"


def _is_external_path(folder: str) -> bool:
    """Return whether `folder` is a full URI. Adopted files use URIs; a table's own folders use relative paths."""
    return ":" in folder


def _write_version(folder: Folder, manifest: Manifest) -> None:
    folder.create(f"versions/{manifest.number:08d}.json", manifest.text())
