"""DuckDB SQL for the load cursor queries."""

from __future__ import annotations

from tillhouse.queries.shared_sql import RAW_DATE

FACT_DATE_JOIN = "SELECT * FROM dim_date SEMI JOIN fact_sales USING (date_id)"


def _cursor_sql(source: str, target: str, default_start: str) -> str:
    """The position of the query `target` against the query `source`; each has a `transaction_date`."""
    return f"""(
    WITH dates AS ({source}),
    mark AS (
        SELECT max(transaction_date) AS loaded_through, coalesce(loaded_through + 1, {default_start}) AS next_date
        FROM ({target})),
    pending AS (SELECT * FROM dates WHERE transaction_date >= (SELECT next_date FROM mark))
    SELECT (SELECT min(transaction_date) FROM dates) AS source_first,
           (SELECT max(transaction_date) FROM dates) AS source_last, loaded_through, next_date,
           (SELECT min(transaction_date) FROM pending) AS next_sales_date,
           (SELECT count(DISTINCT transaction_date) FROM pending) AS pending_days,
           (SELECT count(*) FROM pending) AS pending_rows, NOT EXISTS (FROM pending) AS caught_up
    FROM mark)"""


_EXPORT_DATES = f"SELECT {RAW_DATE} AS transaction_date FROM pos_export"
_FILE_CURSOR = _cursor_sql(
    _EXPORT_DATES, "FROM processed_sales", "(SELECT min(transaction_date) FROM dates)"
)
_TABLE_CURSOR = _cursor_sql(_EXPORT_DATES, "FROM sales_data", "DATE '2025-01-01'")
_STAR_CURSOR = _cursor_sql("FROM sales_data", FACT_DATE_JOIN, "DATE '2025-01-01'")

LOAD_CURSORS = f"""
SELECT 'file' AS target_name, * FROM {_FILE_CURSOR}
UNION ALL SELECT 'table', * FROM {_TABLE_CURSOR}
UNION ALL SELECT 'star', * FROM {_STAR_CURSOR}
"""

NEXT_DATE_FROM_SOURCE = (
    f"SELECT loaded_through, next_date, next_sales_date FROM {_FILE_CURSOR}"
)

NEXT_DATE_WITH_DEFAULT = (
    f"SELECT loaded_through, next_date, next_sales_date FROM {_TABLE_CURSOR}"
)

NEXT_DATE_FROM_STAR = (
    f"SELECT loaded_through, next_date, next_sales_date FROM {_STAR_CURSOR}"
)

CAUGHT_UP_CHECK = f"SELECT next_date, source_last, caught_up FROM {_FILE_CURSOR}"

DATE_BOUNDS = "SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date FROM sales_data"

DATE_SPINE = f"""
SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS transaction_date FROM ({DATE_BOUNDS})
"""
