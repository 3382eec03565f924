"""Generate a small dataset of the edge cases that the tables' loose constraints allow.

All values are synthetic, and many are deliberately corrupted. The output is deterministic for a
given seed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.queries.datasets import TABLES, table_path
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS, SALES_FIELDS

SINGLE_LINE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi"',
    '"',
    "a,b;c",
    "back\\slash\\",
    "#hash",
    "NULL",
    "🎁",
    "\uffff",
]
EDGE_CASE_TEXTS = [
    *SINGLE_LINE_TEXTS,
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "nul\0byte",
    "\ufeffmark",
    "tab\t",
]

LOCATIONS = ["Quay", "quay", "Old Yard", "New Yard", "Café", "Cafe\u0301"]
PRODUCTS = [
    ("Coffee", "Filter", "House Sm"),
    ("Coffee", "Filter", "House Rg"),
    ("Coffee", "Filter", "house rg"),
    ("Tea", "Chai", "Smoky Lg"),
    ("Tea", None, "Smoky Lg"),
    ("Bakery", "Scone", "Plain"),
    (None, None, None),
]
EDGE_CASE_RAW_VALUES = {
    "transaction_id": [
        "007",
        "7.9",
        " 7 ",
        "-0.5",
        "-3",
        "+7",
        "7.",
        ".7",
        "1e3",
        "7\n",
        "٧",
        "9" * 18,
        "9" * 19,
    ],
    "transaction_date": [
        *(
            " 2025-01-20 ",
            "2025-01-20T23:59",
            "2025-01-20 junk",
            "2025-01-20x",
            "2025-01-20\n",
            "2025-1-20",
        ),
        *(
            "2025-02-29",
            "2024-02-29",
            "0000-01-01",
            "2001-01-01",
            "2025/01/20",
            "01/20/2025",
            "20/01/2025",
        ),
    ],
    "transaction_time": [
        *(
            "7:6:5",
            " 07:06:05 ",
            "24:00:00",
            "23:59:60",
            "7:06",
            "07:06:05.999",
            "07:06.5",
            "07:06:05\n",
        ),
        *("12:05 am", "12:05:01 PM", "13:00 pm", "0:30 am", "1:05pm", "007:00:00"),
    ],
    "transaction_qty": ["-1", "0", "2.9", "-0.9", "999999", "1000000", "two", "NaN"],
    "unit_price": [
        "0.001",
        "0.003",
        "-0.003",
        "2.335",
        "999999.999999",
        "1.1234567",
        "3,5",
        "$3",
        " 3 ",
    ],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def day(self, *start_dates: str, span_days: int = 4) -> date:
        return date.fromisoformat(self.pick(start_dates)) + timedelta(
            days=self.random.randrange(span_days)
        )

    def spoil(
        self,
        row: dict,
        protected_columns: tuple[str, ...] = (),
        texts: list[str] = EDGE_CASE_TEXTS,
    ) -> dict:
        """Randomly set fields to null, or descriptive fields to edge-case strings, in place."""
        for name in [name for name in row if name not in protected_columns]:
            if self.chance(0.03):
                row[name] = None
            elif name in ("store_location", *PRODUCT_TEXT_COLUMNS) and self.chance(
                0.06
            ):
                row[name] = self.pick(texts)
        return row

    def sale(self, day: date) -> dict:
        values = (
            f"{self.random.randrange(1, 25)}_{day:%Y%m%d}",
            day,
            self.pick(["00:00:00", "07:06:05", "08:00:00", "23:59:59"]),
            self.pick([1, 1, 1, 2, 3, 0, -1, 40]),
            self.pick([1, 1, 1, 2, 10]),
            self.pick(LOCATIONS),
            self.random.randrange(1, 14),
            self.pick(
                [
                    Decimal("45.00"),
                    Decimal("45.00"),
                    Decimal("37.50"),
                    Decimal("29.99"),
                    Decimal("675.00"),
                ]
            ),
            *self.pick(PRODUCTS),
        )
        return dict(zip(SALES_FIELDS, values))

    def raw_line(self, day: date, texts: list[str] = EDGE_CASE_TEXTS) -> dict:
        record = {
            name: None if value is None else str(value)
            for name, value in self.sale(day).items()
        }
        record |= {
            "transaction_id": record["transaction_id"].partition("_")[0],
            "unit_price": self.pick(["3", "2.5"]),
        }
        for name, values in {
            **EDGE_CASE_RAW_VALUES,
            "store_id": EDGE_CASE_RAW_VALUES["transaction_id"],
        }.items():
            if self.chance(0.12):
                record[name] = self.pick(["", *values])
        return self.spoil(record, texts=texts)

    def csv_field(self, value: str | None, delimiter: str) -> str:
        text = (value or "").replace("\n", "")
        needs_quotes = delimiter in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or self.chance(0.1)
            else text
        )

    def stored_sales(self, count: int, *start_dates: str) -> list[dict]:
        """Generate sales rows with unique ids, some malformed or inconsistent with the date column."""
        rows_by_id = {}
        for _ in range(count):
            row = self.sale(self.day(*start_dates))
            if self.chance(0.04):
                row["transaction_date"] = self.day(*start_dates)
            if self.chance(0.03):
                row["transaction_id"] = self.pick(
                    ["x", "7", "007_20250120", "1_20250230", "9" * 18 + "_20241001"]
                )
            rows_by_id[row["transaction_id"]] = row
        return list(rows_by_id.values())

    def pos_export(self) -> list[dict]:
        rows = []
        for row_seq in self.random.sample(range(-50, 10**6), 900):
            day = self.day(
                "2024-12-30",
                "2025-01-08",
                "2025-01-19",
                "2025-01-30",
                "2025-02-27",
                "2025-06-28",
            )
            record = (
                dict(self.pick(rows))
                if rows and self.chance(0.1)
                else self.raw_line(day)
            )
            delay = timedelta(
                hours=self.pick([-24, 0, 9, 9, 24, 33, 57, 900]),
                microseconds=self.pick([0, 0, 1]),
            )
            rows.append(
                record
                | {
                    "row_seq": row_seq,
                    "received_at": datetime(day.year, day.month, day.day) + delay,
                }
            )
        return rows

    def landing_lines(self) -> list[dict]:
        fields = list(SALES_FIELDS)
        files = {
            "a.csv": (";", fields),
            "B b+%20.csv": (",", [*reversed(fields), "note", "unit_price"]),
            "_hub/é=1.csv": (";", fields[1:7]),
            "007": (",", fields),
            "tabs.csv": ("\t", fields),
            "undated.csv": (";", fields[2:]),
        }
        rows = [
            {"file_name": "only header", "line_no": 5, "line_text": "transaction_date"}
        ]
        for file_name, (delimiter, columns) in files.items():
            header = delimiter.join(
                self.pick([name, f" {name} ", f'"{name}"', f'" {name}"'])
                for name in columns
            )
            lines = [
                self.pick(["", "\ufeff"]) + header,
                header,
                "",
                " ",
                delimiter * (len(columns) - 1),
            ]
            for _ in range(50):
                record = self.raw_line(
                    self.day("2025-01-19", "2025-07-01"), SINGLE_LINE_TEXTS
                )
                values = [
                    self.csv_field(record.get(name), delimiter) for name in columns
                ] + ["surplus"]
                lines.append(
                    delimiter.join(
                        values[: len(columns) + self.pick([0] * 8 + [1, -2])]
                    )
                )
            rows += [
                {"file_name": file_name, "line_no": 7 * n - 3, "line_text": text}
                for n, text in enumerate(lines)
            ]
        return rows

    def export_lines(self) -> list[dict]:
        fields = list(SALES_FIELDS)
        texts = [
            *SINGLE_LINE_TEXTS,
            "two\nlines",
            "\n\n",
            '\n"\n',
            "dos\r\nline",
            "\n" + ";".join(fields) + "\n",
        ]
        raw_dates = [
            "20 jan 2025",
            "20-JAN-25",
            "1/20/25 00:00",
            "January 20, 2025",
            "2/29/99",
            "1/2/99",
            "1 June 2025",
        ]
        files = {
            "a.csv": fields,
            "B b+%20.csv": fields[::-1],
            "c.csv": fields[:7],
            "undated.csv": fields[2:],
        }

        def format_field(value: str | None) -> str:
            skip_quotes = (
                not (value := value or "").startswith('"')
                and not {";", "\n"} & set(value)
                and self.chance(0.9)
            )
            return value if skip_quotes else '"' + value.replace('"', '""') + '"'

        rows = [
            {"file_name": "only header", "line_no": 5, "line_text": "transaction_date"}
        ]
        for file_name, columns in files.items():
            header = ";".join(map(format_field, columns))
            csv_records = [self.pick(["", "\n", "\ufeff"]) + header, header, "", " "]
            for _ in range(80):
                record = self.raw_line(self.day("2025-01-19", "2025-01-30"), texts)
                record |= (
                    {"transaction_date": self.pick(raw_dates)}
                    if self.chance(0.2)
                    else {}
                )
                values = [format_field(record[name]) for name in columns] + [
                    format_field(self.pick(texts))
                ]
                csv_records.append(
                    ";".join(values[: len(columns) + self.pick([0] * 8 + [1, -2])])
                )
            lines = "\n".join(
                csv_records + ['1;"broken off\n2;2025-01-20'] * (file_name == "c.csv")
            ).split("\n")
            rows += [
                {"file_name": file_name, "line_no": 7 * n - 3, "line_text": text}
                for n, text in enumerate(lines)
            ]
        return rows

    def bucket_rows(self) -> list[dict]:
        uploads = [
            ("transformed.csv", {}),
            ("transformed.csv", {"store_location": "", "transaction_id": ""}),
            ("transformed.csv", {"transaction_time": "7:06:05"}),
            ("transformed.csv", {"transaction_date": "2025-02-30"}),
            ("transformed.csv", {"transaction_date": "2025-07-01\n"}),
            ("transformed.csv", {"unit_price": None}),
            *(
                (name, {})
                for name in (
                    "Transformed.csv",
                    "old/transformed.csv",
                    "transformed.csv ",
                    "",
                )
            ),
        ]
        rows = []
        for index, (object_name, first_row_overrides) in enumerate(uploads):
            upload = {
                "object_name": object_name,
                "uploaded_at": datetime(2025, 3, 9, 2, 30, 0, index * 1500),
            }
            sales = [
                self.spoil(self.sale(self.day("2025-07-01")), SALES_FIELDS[:8])
                for _ in range(30)
            ]
            sales = [
                sale | {"transaction_date": str(sale["transaction_date"])} | upload
                for sale in sales
            ]
            rows += [sales[0] | first_row_overrides, *sales, sales[1]]
        return rows

    def location_map(self) -> list[dict]:
        mapping = {
            "Old Yard": "New Yard",
            "New Yard": "Quay",
            "quay": "Quay",
            "": "Nowhere",
            " ": "",
        }
        return [
            {"raw_location": raw, "mapped_location": mapped}
            for raw, mapped in mapping.items()
        ]

    def processed_sales(self) -> list[dict]:
        rows = self.stored_sales(
            300, "2024-12-30", "2025-01-08", "2025-01-19", "2025-02-10", "2025-02-26"
        )
        for row in self.random.sample(rows, 12):
            row["transaction_time"] = self.pick(
                ["7:06:05", "24:00:00", "", " 08:00:00", "08:00:00\n"]
            )
        return [self.spoil(row, ("transaction_id",)) for row in rows]

    def sales_data(self) -> list[dict]:
        sundays = [
            str(date(2024, 9, 1) + timedelta(weeks=week)) for week in range(0, 22, 2)
        ]
        rows = self.stored_sales(
            1200, *sundays, "2024-11-29", "2024-12-18", "2024-12-30", "2025-01-28"
        )
        for row in rows:
            row["transaction_time"] = self.pick(
                [0, 86400, -1, 86399, 25565, 28800, 28800, 115200, -(2**31)]
            )
            row["store_id"] = self.pick([str(row["store_id"])] * 12 + ["01", ""])
            row["product_id"] = str(
                self.random.randrange(400) if self.chance(0.05) else row["product_id"]
            )
        return [self.spoil(row, ("transaction_id",)) for row in rows]

    def dim_date(self) -> list[dict]:
        days = [
            date(2024, 6, 2) + timedelta(days=offset)
            for offset in (0, 7, 63, 91, 92, 105, 105, 106, 119, 121)
        ]
        rows = [
            {
                "date_id": date_id,
                "transaction_date": day,
                "day": day.day,
                "month": 1,
                "year": 1,
                "weekday": "Someday",
            }
            for date_id, day in zip([4, -2, 0, 9, 1, 7, 3, 8, 5, 20], days)
        ]
        return [self.spoil(row, ("date_id", "transaction_date")) for row in rows]

    def dim_time(self) -> list[dict]:
        times = {
            3: ("08:00:00", 8),
            1: ("08:00:00", None),
            2: ("07:06:05", 7),
            5: ("0:00:00", 0),
        }
        return [
            {"time_id": key, "transaction_time": time, "hour": hour}
            for key, (time, hour) in times.items()
        ]

    def dim_store(self) -> list[dict]:
        locations = {5: "Quay", 2: "Quay", 7: None, 3: None, 1: "Café", 4: ""}
        return [
            {"store_id": key, "store_location": location}
            for key, location in locations.items()
        ]

    def dim_product(self) -> list[dict]:
        products = [*PRODUCTS[:2], *PRODUCTS[3:], PRODUCTS[0], PRODUCTS[-1]]
        prices = [Decimal("45.00"), Decimal("30.00"), None]
        return [
            {
                "product_id": 8 - index,
                "unit_price": self.pick(prices),
                **dict(zip(PRODUCT_TEXT_COLUMNS, product)),
            }
            for index, product in enumerate(products)
        ]

    def fact_sales(self) -> list[dict]:
        facts = []
        for sale in self.stored_sales(
            300, "2024-06-02", "2024-09-01", "2024-09-15", "2024-09-27"
        ):
            foreign_keys = {
                name: self.random.randrange(-2, 12)
                for name in ("date_id", "time_id", "store_id", "product_id")
            }
            amount = (
                None
                if self.chance(0.1)
                else sale["transaction_qty"] * sale["unit_price"]
            )
            facts.append(sale | foreign_keys | {"total_amount": amount})
        return facts


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to `data_dir` as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables to `data_dir` with their rows in random order."""
    generator = _EdgeCaseGenerator(seed)
    tables = {name: getattr(generator, name)() for name in TABLES}
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_tables(data_dir, tables)
