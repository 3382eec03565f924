"""JDBC access to SQL database tables, with reads and writes running on the executors."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import batched
from math import ceil
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.times import cast_time, time_of_day
from tillhouse.operators.filters import filter_date_range
from tillhouse.operators.merging import TRANSACTION_KEY, find_new_rows
from tillhouse.operators.ordering import number_rows
from tillhouse.periods import DateRange
from tillhouse.runtime import checkpoint_rows, run_concurrently
from tillhouse.sources.dialects import get_dialect

CHUNK_ROWS = 5000

_MAX_WRITE_ATTEMPTS = 4
_TIME_COLUMN = "transaction_time"
_ROW_NUMBER_COLUMN = "stage_row"
_DRIVER_OPTION = "driver"

# SQLSTATE class for retryable transaction rollbacks, such as deadlocks.
_ROLLBACK_SQLSTATE_CLASS = "40"

_log = logging.getLogger(__name__)


class Database:
    """JDBC client for MySQL, PostgreSQL or Derby. Database errors propagate and fail the job.

    Args:
        url: The JDBC URL.
        properties: Credentials and additional options for Spark's JDBC data source.
        connections: Maximum number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark, self.connections = spark, connections
        self._url = url
        self._properties = dict(properties or {})
        self._dialect = get_dialect(url)

    def highest(self, table: str, *columns: str) -> tuple:
        """Return the maximum of each column, computed in the database."""
        return self._aggregate(table, [("MAX", column) for column in columns])

    def highest_referenced(
        self, table: str, column: str, referencing_table: str, join_key: str
    ) -> object:
        """Query the database for the maximum `column` among rows whose `join_key` appears in `referencing_table`."""
        table, column, referencing_table, join_key = map(
            self._dialect.quote, (table, column, referencing_table, join_key)
        )
        query = f"SELECT MAX(t.{column}) AS highest FROM {table} t JOIN {referencing_table} r ON r.{join_key} = t.{join_key}"
        return self._reader(query=query).load().first()[0]

    def read(
        self, table: str, split_by: str | None, ranges_from: str | None = None
    ) -> DataFrame:
        """Read a full table, range-partitioned on the date or numeric column `split_by` if given.

        `ranges_from` can name a smaller table with a similar value range to query for the partition bounds.
        """
        if split_by is None:
            return self._reader(dbtable=self._dialect.quote(table)).load()
        bounds = self._aggregate(
            ranges_from or table, [("MIN", split_by), ("MAX", split_by)]
        )
        return self._read_split(self._dialect.quote(table), split_by, *bounds)

    def read_range(
        self,
        table: str,
        period: DateRange,
        date_column: str = "transaction_date",
        split_by: str | None = None,
    ) -> DataFrame:
        """Read the rows within `period`, pushing the date filter down to the database.

        The read is partitioned by date. For a short range with many rows per day, pass a numeric column
        as `split_by` instead.
        """
        if split_by is None:
            df = self._read_split(
                self._dialect.quote(table), date_column, period.start, period.end
            )
        else:
            df = self.read(table, split_by)
        return filter_date_range(df, period, date_column)

    def ensure_table(
        self, table: str, schema: StructType, key: Sequence[str] = TRANSACTION_KEY
    ) -> None:
        """Create a table with a primary key if it does not exist."""
        db_schema, _, table_name = table.rpartition(".")
        with self._connection() as connection:
            metadata = connection.getMetaData()
            result_set = metadata.getTables(
                connection.getCatalog(),
                db_schema or connection.getSchema(),
                table_name,
                None,
            )
            with closing(result_set):
                exists = any(
                    result_set.getString("TABLE_NAME") == table_name
                    for _ in iter(result_set.next, False)
                )
            if not exists:
                _commit_with_retry(
                    connection, self._dialect.create_table(table, schema, key)
                )

    def append(
        self,
        df: DataFrame,
        table: str,
        key: Sequence[str] = TRANSACTION_KEY,
        page_rows: int = CHUNK_ROWS,
        split_by: str | None = None,
    ) -> None:
        """Insert rows in batches. Keys must be unique and not already in the table.

        Each task runs in one transaction. If a committed task is retried, for example after executor loss,
        it hits a duplicate key error and fails the write. Failed writes are therefore retried with only the
        rows that are still missing; persistent errors are raised.
        """
        pending_df = self._with_time_as_stored(df, table)
        for _ in range(_MAX_WRITE_ATTEMPTS - 1):
            try:
                return self._insert(pending_df, table, page_rows)
            except Py4JJavaError:
                _log.warning(
                    "a write to %s failed; repeating it for the missing rows",
                    table,
                    exc_info=True,
                )
                pending_df = checkpoint_rows(
                    find_new_rows(pending_df, self.read(table, split_by), key)
                )
        return self._insert(pending_df, table, page_rows)

    def insert_absent(
        self,
        df: DataFrame,
        table: str,
        key: Sequence[str] = TRANSACTION_KEY,
        page_rows: int = CHUNK_ROWS,
    ) -> int:
        """Insert rows with new keys in a single transaction and return the inserted row count.

        Executors batch-load a staging table and keys are compared in the database, so none are read into Spark.
        """
        with self._staged(df, table, key, page_rows) as (
            staging_table,
            _,
        ), self._connection() as connection:
            return _commit_with_retry(
                connection,
                self._dialect.insert_absent(table, staging_table, df.columns, key),
            )

    def known_keys(self, keys_df: DataFrame, table: str) -> DataFrame:
        """Return the keys in `keys_df` that exist in the table. Only matching keys are fetched."""
        dialect = self._dialect
        with self._staged(keys_df, table, keys_df.columns) as (
            staging_table,
            row_count,
        ):
            subquery = f"(SELECT * FROM {dialect.quote(staging_table)} s WHERE {dialect.is_stored(table, keys_df.columns)}) known"
            return checkpoint_rows(
                self._read_split(subquery, _ROW_NUMBER_COLUMN, 1, row_count).select(
                    *keys_df.columns
                )
            )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key: Sequence[str] = TRANSACTION_KEY,
        chunk_rows: int | None = CHUNK_ROWS,
    ) -> int:
        """Upsert rows with unique keys, committing every `chunk_rows` rows (once if None); return the row count.

        Executors load a staging table, which the database merges in chunks. Each connection handles a separate
        key range. An interrupted run leaves only complete chunks, which a rerun can safely merge again.
        """
        if chunk_rows is not None and chunk_rows < 1:
            raise ValueError("a chunk must hold at least one row")

        def merge_chunks(
            staging_table: str, chunk_starts: Sequence[int], chunk_size: int
        ) -> None:
            with self._connection() as connection:
                for start in chunk_starts:
                    predicate = f"s.{self._dialect.quote(_ROW_NUMBER_COLUMN)} BETWEEN {start} AND {start + chunk_size - 1}"
                    _commit_with_retry(
                        connection,
                        *self._dialect.upsert(
                            table, staging_table, df.columns, key, predicate
                        ),
                    )

        with self._staged(df, table, key) as (staging_table, row_count):
            chunks = range(1, row_count + 1, chunk_rows or row_count or 1)
            connections = self.connections if self._dialect.merges_in_parallel else 1
            chunk_groups = batched(chunks, ceil(len(chunks) / connections) or 1)
            run_concurrently(
                self.spark,
                (
                    partial(merge_chunks, staging_table, group, chunks.step)
                    for group in chunk_groups
                ),
            )
        return row_count

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, key: Sequence[str], page_rows: int = CHUNK_ROWS
    ) -> Iterator[tuple[str, int]]:
        """Load `df`, numbered in key order, into a temporary staging table and yield its name and row count."""
        numbered_df = number_rows(
            self._with_time_as_stored(df, table), key, _ROW_NUMBER_COLUMN
        )
        staging_table = f"{table}_stage_{uuid4().hex[:8]}"
        with self._connection() as connection:
            _commit_with_retry(
                connection,
                self._dialect.create_table(
                    staging_table, numbered_df.schema, [_ROW_NUMBER_COLUMN, *key]
                ),
            )
            try:
                self.append(
                    numbered_df,
                    staging_table,
                    [_ROW_NUMBER_COLUMN],
                    page_rows,
                    split_by=_ROW_NUMBER_COLUMN,
                )
                yield staging_table, numbered_df.count()
            finally:
                _commit_with_retry(
                    connection, f"DROP TABLE {self._dialect.quote(staging_table)}"
                )

    def _insert(self, df: DataFrame, table: str, page_rows: int) -> None:
        writer = df.write.mode("append").options(
            batchsize=page_rows, numPartitions=self.connections
        )
        writer.jdbc(self._url, self._dialect.quote(table), properties=self._properties)

    def _with_time_as_stored(self, df: DataFrame, table: str) -> DataFrame:
        """Cast the transaction time to the target column's type: seconds, string or SQL TIME."""
        if _TIME_COLUMN not in df.columns:
            return df
        source_type, target_type = (
            frame.schema[_TIME_COLUMN].dataType
            for frame in (df, self.read(table, split_by=None))
        )
        return (
            df
            if source_type == target_type
            else df.withColumn(
                _TIME_COLUMN,
                cast_time(time_of_day(col(_TIME_COLUMN), source_type), target_type),
            )
        )

    def _aggregate(self, table: str, aggregations: Sequence[tuple[str, str]]) -> tuple:
        quote = self._dialect.quote
        exprs = (
            f"{function}({quote(column)}) AS value_{i}"
            for i, (function, column) in enumerate(aggregations)
        )
        return tuple(
            self._reader(query=f"SELECT {', '.join(exprs)} FROM {quote(table)}")
            .load()
            .first()
        )

    def _reader(self, **options: object) -> DataFrameReader:
        defaults = {
            "url": self._url,
            "fetchsize": CHUNK_ROWS,
            "preferTimestampNTZ": True,
        }
        return self.spark.read.format("jdbc").options(
            **defaults | self._properties | options
        )

    def _read_split(
        self,
        relation: str,
        partition_column: str,
        lower_bound: object,
        upper_bound: object,
    ) -> DataFrame:
        reader = self._reader(dbtable=relation)
        if lower_bound is None or lower_bound >= upper_bound:
            return reader.load()
        bounds = {"lowerBound": str(lower_bound), "upperBound": str(upper_bound)}
        return reader.options(
            partitionColumn=partition_column, numPartitions=self.connections, **bounds
        ).load()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a driver-side connection for statements that transfer no rows; roll back uncommitted work on exit."""
        jvm = self.spark._jvm
        if _DRIVER_OPTION in self._properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self._properties[_DRIVER_OPTION])
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def _commit_with_retry(
    connection: JavaObject, *statements: str, attempts: int = _MAX_WRITE_ATTEMPTS
) -> int:
    """Execute statements in one transaction, retrying on deadlock, and return the affected row count."""
    try:
        with closing(connection.createStatement()) as jdbc_statement:
            affected_rows = sum(
                jdbc_statement.executeLargeUpdate(sql) for sql in statements
            )
        connection.commit()
    except Py4JJavaError as error:
        if attempts == 1 or not (error.java_exception.getSQLState() or "").startswith(
            _ROLLBACK_SQLSTATE_CLASS
        ):
            raise
        connection.rollback()
        return _commit_with_retry(connection, *statements, attempts=attempts - 1)
    return affected_rows
