"""DuckDB SQL for the CSV file loads."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    SECONDS_TO_TIME,
    SALES_COLUMNS,
    LANDING_CTES,
    RAW_DATE,
    between,
    cleaned_cte,
    deduplicated_cte,
)


def _csv_round_trip_sql(query: str, id_type: str) -> str:
    """Build SQL that simulates a CSV round trip of the sales columns in `query`: empty strings become null."""
    return f"""
SELECT transaction_id, transaction_date, nullif(transaction_time, '') AS transaction_time, transaction_qty,
       nullif(store_id::VARCHAR, '')::{id_type} AS store_id, nullif(store_location, '') AS store_location,
       nullif(product_id::VARCHAR, '')::{id_type} AS product_id, unit_price,
       nullif(product_category, '') AS product_category, nullif(product_type, '') AS product_type,
       nullif(product_detail, '') AS product_detail
FROM ({query})"""


def _replace_range_sql(condition: str) -> str:
    """Build SQL that replaces `processed_sales` rows matching `condition` with the `winners` CTE, unless it is empty."""
    return f"""
    SELECT {SALES_COLUMNS} FROM winners
    UNION ALL
    SELECT {SALES_COLUMNS} FROM processed_sales ANTI JOIN winners USING (transaction_id)
    WHERE ({condition}) IS NOT TRUE OR NOT EXISTS (FROM winners)"""


_BACKFILL_FILTER = between("2025-01-10", "2025-03-02")
_JANUARY_FILTER = between("2025-01-01", "2025-01-31")
_NEXT_DAY_FILTER = """transaction_date = (
    SELECT min(transaction_date) FROM cleaned WHERE transaction_id IS NOT NULL
    AND (transaction_date <= (SELECT max(transaction_date) FROM processed_sales)) IS NOT TRUE)"""
_CLEANED_EXPORT = f"SELECT {SALES_COLUMNS} FROM cleaned"
_WITH_CLOCK_TIMES = (
    f"SELECT * REPLACE ({SECONDS_TO_TIME} AS transaction_time) FROM sales_data"
)

BACKFILL_FILES = f"WITH {cleaned_cte()}, {deduplicated_cte(_BACKFILL_FILTER)} {_csv_round_trip_sql(_replace_range_sql(_BACKFILL_FILTER), 'BIGINT')}"

INCREMENT_FILES = f"WITH {cleaned_cte()}, {deduplicated_cte(_NEXT_DAY_FILTER)} {_csv_round_trip_sql(_replace_range_sql('false'), 'BIGINT')}"

INCREMENT_RAW_APPEND = f"""
WITH {LANDING_CTES},
dated AS (SELECT * REPLACE ({RAW_DATE} AS transaction_date) FROM landed)
SELECT {SALES_COLUMNS} FROM dated WHERE transaction_date IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY transaction_date) <= 3
"""

EXPORT_SORTED_CSV = f"""
SELECT row_number() OVER (ORDER BY transaction_date NULLS LAST, transaction_time NULLS LAST, transaction_id)
           AS row_position, *
FROM ({_csv_round_trip_sql(_WITH_CLOCK_TIMES, "VARCHAR")})
"""

TARGET_SCAN = _csv_round_trip_sql("FROM processed_sales", "BIGINT")

CSV_OVERWRITE = (
    f"WITH {cleaned_cte()} {_csv_round_trip_sql(_CLEANED_EXPORT, 'VARCHAR')}"
)

CSV_APPEND = f"WITH {cleaned_cte()} {_csv_round_trip_sql(_CLEANED_EXPORT + ' UNION ALL FROM processed_sales', 'VARCHAR')}"

REPLACE_DATE_RANGE = f"""
WITH winners AS ({_WITH_CLOCK_TIMES} WHERE {_JANUARY_FILTER}) {_csv_round_trip_sql(_replace_range_sql(_JANUARY_FILTER), "VARCHAR")}
"""

SKIP_EMPTY_BATCH = _csv_round_trip_sql("FROM processed_sales", "BIGINT")
