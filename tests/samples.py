"""Small synthetic sales samples, and test helpers for building and collecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import OPERATIONAL_SALES, RAW_EXPORT, SALES_FIELDS

HEADER = ";".join(SALES_FIELDS)

# Deliberate data quality issues: a corrected record, an invalid time, an invalid date, a missing id, and no sales on January 3.
SAMPLE_EXPORT = f"""{HEADER}
1;2025-01-01;7:06:11;2;5;Lower Manhattan;32;3.00;Coffee;Filter;House Rg
2;2025-01-01;07:08:56;1;3;Astoria;57;3.10;Tea;Chai;Masala Lg
2;2025-01-01;07:09:00;3;3;Astoria;57;3.10;Tea;Chai;Masala Lg
1;2025-01-02;07:06:11;1;8.0;Hell's Kitchen;32;3.25;Coffee;Filter;House Rg
3;2025-01-02;junk;1;8;Hell's Kitchen;70;2.50;Bakery;Scone;Plain
4;not-a-date;09:00:00;1;5;Lower Manhattan;70;2.50;Bakery;Scone;Plain
;2025-01-02;10:00:00;1;5;Lower Manhattan;70;2.50;Bakery;Scone;Plain
5;2025-01-04;23:59:59;2;9;Harbour;71;4.00;Bakery;Pastry;
6;2025-01-04;00:00:00;1;9;Harbour;71;2.00;Bakery;Muffin;Bran
7;2025-01-05;08:00:00;1;3;Astoria;57;3.10;Tea;Chai;Masala Lg
"""
SAMPLE_EXPORT_IDS = [
    "1_20250101",
    "2_20250101",
    "1_20250102",
    "3_20250102",
    "6_20250104",
    "5_20250104",
    "7_20250105",
]

_DEFAULT_SALE = {
    "store_id": "9",
    "store_location": "Harbour",
    "product_id": "32",
    "product_category": "Coffee",
    "product_type": "Filter",
    "product_detail": "House Rg",
}


def write_export(
    directory: Path, text: str = SAMPLE_EXPORT, filename: str = "export.csv"
) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def make_raw_line(
    row_seq: int, number: str | None, day: str | None, **fields: object
) -> dict:
    """Build a raw point-of-sale record, with `fields` overriding the defaults."""
    defaults = {
        "transaction_time": "08:00:00",
        "transaction_qty": "1",
        "unit_price": "3",
        **_DEFAULT_SALE,
    }
    key_fields = {"row_seq": row_seq, "transaction_id": number, "transaction_date": day}
    return {"received_at": datetime(2025, 1, 1), **defaults, **key_fields, **fields}


def sale(number: int, day: str, **fields: object) -> dict:
    """Build an operational sales row, with `fields` overriding the defaults."""
    defaults = {
        "transaction_time": 28800,
        "transaction_qty": 1,
        "unit_price": Decimal("45.00"),
        **_DEFAULT_SALE,
    }
    key_fields = {
        "transaction_id": f"{number}_{day.replace('-', '')}",
        "transaction_date": date.fromisoformat(day),
    }
    return {**defaults, **key_fields, **fields}


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def lines(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, RAW_EXPORT)


def make_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, OPERATIONAL_SALES)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted so the result is independent of storage order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by transaction id, asserting that the ids are unique."""
    pairs = collect_sorted_rows(df, "transaction_id", column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""
