"""Star schema storage: five tables in either a single folder or a SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions.times import time_of_day
from tillhouse.operators.columns import conform_columns, enforce_schema
from tillhouse.operators.dimensions import attach_attributes
from tillhouse.operators.star import DATES, DIMENSIONS, TIMES, StarSchema
from tillhouse.runtime import checkpoint_rows
from tillhouse.sources.database import Database
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import (
    get_new_rows,
    get_matching_rows,
    transaction_layout,
)

FACT_TABLE = "fact_sales"

INCREMENTAL_STAR = {
    **{
        dimension.name: TableLayout(dimension.schema, key=(dimension.id,))
        for dimension in DIMENSIONS
    },
    FACT_TABLE: transaction_layout(schemas.FACT_SALES),
}
SMART_STAR = {
    "dim_date": TableLayout(schemas.SMART_DIM_DATE, key=("date_key",)),
    "dim_time": TableLayout(schemas.SMART_DIM_TIME, key=("time_key",)),
    "dim_store": TableLayout(schemas.SMART_DIM_STORE, key=("store_key",)),
    "dim_product": TableLayout(schemas.SMART_DIM_PRODUCT, key=("product_key",)),
    FACT_TABLE: transaction_layout(schemas.SMART_FACT_SALES),
}
SNAPSHOT_STAR = {
    name: TableLayout(schema, order=() if name == FACT_TABLE else tuple(schema.names))
    for name, schema in schemas.SNAPSHOT_STAR.items()
}

Layouts = Mapping[str, TableLayout]


class StoredStar:
    """A file-based star schema with one subfolder per table, such as `<path>/dim_date` and `<path>/fact_sales`."""

    def __init__(
        self, spark: SparkSession, path: str, layouts: Layouts = INCREMENTAL_STAR
    ) -> None:
        """Open an existing star schema; raise `FileNotFoundError` if any table is missing."""
        self.spark, self.path = spark, str(path)
        # Loads write dimensions before facts, so opening the fact table first ensures its foreign keys resolve.
        self.tables = {
            name: StoredTable(spark, f"{path}/{name}", layouts[name])
            for name in reversed(layouts)
        }

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        layouts: Layouts = INCREMENTAL_STAR,
        adopt: Mapping[str, str] | None = None,
    ) -> StoredStar:
        """Create a star schema. Each table starts empty unless `adopt` maps it to existing files."""
        for name, layout in layouts.items():
            StoredTable.create(spark, f"{path}/{name}", layout, (adopt or {}).get(name))
        return cls(spark, path, layouts)

    @classmethod
    def ensure(
        cls, spark: SparkSession, path: str, layouts: Layouts = INCREMENTAL_STAR
    ) -> StoredStar:
        """Open the star schema, creating it if it does not exist.

        The fact table is created last, so if it exists, a missing dimension indicates corruption. Opening
        then fails to avoid reassigning surrogate keys that existing facts already reference.
        """
        if not StoredTable.exists(spark, f"{path}/{FACT_TABLE}"):
            for name, layout in layouts.items():
                StoredTable.ensure(spark, f"{path}/{name}", layout)
        return cls(spark, path, layouts)

    @property
    def facts(self) -> StoredTable:
        return self.tables[FACT_TABLE]

    def read(self) -> StarSchema:
        """Read the current rows of all five tables; raise `RuntimeError` if they come from different rebuilds."""
        if len({table.notes.get("edition") for table in self.tables.values()}) > 1:
            raise RuntimeError(
                f"the rebuild of {self.path} has not finished, so its ids do not match"
            )
        return StarSchema(**{name: table.read() for name, table in self.tables.items()})

    def known_ids(self, df: DataFrame) -> DataFrame:
        """Return the transaction IDs in `df` that exist in the fact table, reading only the matching days."""
        return get_matching_rows(self.facts, df).select("transaction_id")

    def add_facts(self, facts_df: DataFrame, ids_df: DataFrame) -> int:
        """Append new facts and return the inserted row count.

        `facts_df` must include `transaction_date`. `ids_df` holds just its transaction IDs and is cheaper to compute.
        """
        batch_stats = self.facts.arrivals(ids_df)
        observation = Observation()
        latest_date = self.latest_fact_date()
        new_facts_df = get_new_rows(self.facts, facts_df, batch_stats, ids_df).observe(
            observation, F.max("transaction_date").cast("string")
        )
        staged = self.facts.stage(new_facts_df, batch_stats.sizes)
        if staged.row_count:
            self.facts.publish(
                staged,
                (),
                latest_date=max(
                    *observation.get.values(), str(latest_date or date.min)
                ),
            )
        return staged.row_count

    def latest_fact_date(self) -> date | None:
        """Return the latest date referenced by the fact table."""
        latest_date = self._fact_notes()["latest_date"]
        return latest_date and date.fromisoformat(latest_date)

    def ids_used_by_facts(self) -> dict[str, int | None]:
        """Return an upper bound per dimension on any orphaned foreign keys in the fact table."""
        return self._fact_notes()["highest_ids"]

    def _fact_notes(self) -> dict[str, object]:
        """Return the fact table's metadata, computing it on first use.

        One scan is enough: later loads only reference existing dimension rows and update the latest date on commit.
        """
        if "highest_ids" not in self.facts.notes:
            dated_facts_df = attach_attributes(
                self.facts.read(),
                self.tables[DATES.name].read(),
                DATES,
                "transaction_date",
            )
            max_id_exprs = (
                F.max(dimension.id).alias(dimension.id) for dimension in DIMENSIONS
            )
            stats = (
                dated_facts_df.agg(
                    F.max("transaction_date").cast("string").alias("latest_date"),
                    *max_id_exprs,
                )
                .first()
                .asDict()
            )
            self.facts.annotate(latest_date=stats.pop("latest_date"), highest_ids=stats)
        return self.facts.notes


@dataclass(frozen=True)
class DatabaseTable:
    """A star schema table in a database, with a read and append interface like `StoredTable`."""

    database: Database
    name: str
    layout: TableLayout

    def read(self) -> DataFrame:
        """Read the table and conform it to the declared schema, regardless of the database column types."""
        if self.name == FACT_TABLE:
            df = self.database.read(
                FACT_TABLE, split_by=TIMES.id, ranges_from=TIMES.name
            )
        else:
            df = self.database.read(self.name, split_by=self.layout.key[0])
        time_type = schemas.get_column_types(df.schema).get(
            "transaction_time", schemas.TEXT
        )
        if time_type != schemas.TEXT:
            df = df.withColumn(
                "transaction_time", time_of_day(col("transaction_time"), time_type)
            )
        return conform_columns(df, self.layout.schema)

    def append(self, df: DataFrame) -> int:
        """Insert rows with new keys in a single transaction and return the inserted row count."""
        return self.database.insert_absent(
            enforce_schema(df, self.layout.schema), self.name, self.layout.key
        )

    def appended(self, df: DataFrame) -> DataFrame:
        """Checkpoint, append and return `df`, whose keys are expected to be new."""
        self.append(df := checkpoint_rows(df))
        return df


class DatabaseStar:
    """The incremental star schema in a SQL database. Its five tables are created if they do not exist.

    Load jobs assign the surrogate keys, so no other writer may insert dimension rows. Rejected rows are
    stored under `path`, if given.
    """

    def __init__(self, database: Database, path: str | None = None) -> None:
        self.spark, self.path = database.spark, path
        self.tables = {
            name: DatabaseTable(database, name, layout)
            for name, layout in INCREMENTAL_STAR.items()
        }
        self.facts = self.tables[FACT_TABLE]
        for name, layout in INCREMENTAL_STAR.items():
            database.ensure_table(name, layout.schema, layout.key)

    def read(self) -> StarSchema:
        """Read all five tables lazily, so results reflect the database state when a job runs."""
        return StarSchema(**{name: table.read() for name, table in self.tables.items()})

    def known_ids(self, df: DataFrame) -> DataFrame:
        """Return the transaction IDs in `df` that exist in the fact table, matched in the database."""
        return self.facts.database.known_keys(df.select("transaction_id"), FACT_TABLE)

    def add_facts(self, facts_df: DataFrame, ids_df: DataFrame) -> int:
        """Append new facts and return the inserted row count. `ids_df` is unused because the database compares keys."""
        return self.facts.append(facts_df)

    def latest_fact_date(self) -> date | None:
        """Return the latest date referenced by the fact table, computed in the database."""
        return self.facts.database.highest_referenced(
            DATES.name, "transaction_date", FACT_TABLE, DATES.id
        )

    def ids_used_by_facts(self) -> dict[str, int | None]:
        """Return the maximum of each foreign key in the fact table, computed in the database."""
        id_columns = [dimension.id for dimension in DIMENSIONS]
        return dict(
            zip(id_columns, self.facts.database.highest(FACT_TABLE, *id_columns))
        )
