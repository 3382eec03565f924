"""SQL dialects for the supported databases."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

# Spark reads SQL TIME as a timestamp. Mapping it back is safe because these tables have no other timestamp columns.
_STANDARD_TYPE_NAMES = {
    "DOUBLE": "DOUBLE PRECISION",
    "TIMESTAMP": "TIME",
    "TIMESTAMP_NTZ": "TIME",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific identifier quoting, text types and syntax for upserting from a staging table.

    `key_text_type` is the widest text type the database can index. Longer keys cause a database error.
    """

    quote_mark: str
    text_type: str
    key_text_type: str
    upsert_templates: tuple[str, ...]
    assignment_template: str
    merges_in_parallel: bool = True

    def quote(self, identifier: str) -> str:
        """Quote and escape a table or column identifier, treating dots as schema separators."""
        mark = self.quote_mark
        return ".".join(
            mark + part.replace(mark, mark * 2) + mark for part in identifier.split(".")
        )

    def create_table(self, table: str, schema: StructType, key: Sequence[str]) -> str:
        """Build a CREATE TABLE statement with a primary key."""
        column_defs = ", ".join(
            self._column(field, field.name in key) for field in schema
        )
        return f"CREATE TABLE {self.quote(table)} ({column_defs}, PRIMARY KEY ({self._each('{0}', key)}))"

    def upsert(
        self,
        table: str,
        staging_table: str,
        columns: Sequence[str],
        key: Sequence[str],
        predicate: str,
    ) -> list[str]:
        """Build the statements that upsert rows matching `predicate` from `staging_table` (aliased as `s`)."""
        template_args = {
            "table": self.quote(table),
            "stage": self.quote(staging_table),
            "chunk": self.quote(f"{staging_table}_chunk"),
            "selection": predicate,
            "columns": self._each("{0}", columns),
            "values": self._each("s.{0}", columns),
            "key": self._each("{0}", key),
            "same_key": self._each("t.{0} = s.{0}", key, " AND "),
            "assignments": self._each(
                self.assignment_template, (name for name in columns if name not in key)
            ),
        }
        return [template.format(**template_args) for template in self.upsert_templates]

    def insert_absent(
        self, table: str, staging_table: str, columns: Sequence[str], key: Sequence[str]
    ) -> str:
        """Build an INSERT statement for the rows in `staging_table` whose key is not in `table`."""
        return _INSERT_TEMPLATE.format(
            table=self.quote(table),
            stage=self.quote(staging_table),
            columns=self._each("{0}", columns),
            values=self._each("s.{0}", columns),
            selection=f"NOT {self.is_stored(table, key)}",
        )

    def is_stored(self, table: str, key: Sequence[str]) -> str:
        """Build an EXISTS predicate that checks `table` for the key of the row aliased as `s`."""
        return f"EXISTS (SELECT 1 FROM {self.quote(table)} t WHERE {self._each('t.{0} = s.{0}', key, ' AND ')})"

    def _each(self, template: str, names: Iterable[str], separator: str = ", ") -> str:
        return separator.join(template.format(self.quote(name)) for name in names)

    def _column(self, field: StructField, is_key: bool) -> str:
        if isinstance(field.dataType, StringType):
            sql_type = self.key_text_type if is_key else self.text_type
        else:
            sql_type = field.dataType.simpleString().upper()
            sql_type = _STANDARD_TYPE_NAMES.get(sql_type, sql_type)
        return f"{self.quote(field.name)} {sql_type}{' NOT NULL' if is_key or not field.nullable else ''}"


_INSERT_TEMPLATE = (
    "INSERT INTO {table} ({columns}) SELECT {values} FROM {stage} s WHERE {selection}"
)

DIALECTS = {
    "mysql": Dialect(
        quote_mark="`",
        text_type="LONGTEXT",
        key_text_type="VARCHAR(760) COLLATE utf8mb4_bin",
        upsert_templates=(_INSERT_TEMPLATE + " ON DUPLICATE KEY UPDATE {assignments}",),
        assignment_template="{0} = s.{0}",
    ),
    "postgresql": Dialect(
        quote_mark='"',
        text_type="TEXT",
        key_text_type="TEXT",
        upsert_templates=(
            _INSERT_TEMPLATE + " ON CONFLICT ({key}) DO UPDATE SET {assignments}",
        ),
        assignment_template="{0} = EXCLUDED.{0}",
    ),
    # Derby's MERGE source must be a full table, so each chunk is copied to a new table, which locks the catalog.
    "derby": Dialect(
        quote_mark='"',
        text_type="CLOB",
        key_text_type="VARCHAR(32672)",
        upsert_templates=(
            "CREATE TABLE {chunk} AS SELECT {columns} FROM {stage} WITH NO DATA",
            "INSERT INTO {chunk} SELECT {values} FROM {stage} s WHERE {selection}",
            "MERGE INTO {table} t USING {chunk} s ON {same_key} WHEN MATCHED THEN UPDATE SET {assignments} "
            "WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})",
            "DROP TABLE {chunk}",
        ),
        assignment_template="{0} = s.{0}",
        merges_in_parallel=False,
    ),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, or raise `ValueError` if the database is unsupported."""
    for name, dialect in DIALECTS.items():
        if url.startswith(f"jdbc:{name}:"):
            return dialect
    raise ValueError(f"the JDBC URL must name one of {', '.join(DIALECTS)}")
