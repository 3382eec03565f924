"""DuckDB SQL for the queries that read from and load into a SQL database."""

from __future__ import annotations

from tillhouse.queries import table_loads_sql
from tillhouse.queries.shared_sql import (
    SECONDS_TO_TIME,
    FACT_COLUMNS,
    LINE_TOTAL,
    NEXT_DAY_MERGE_CTES,
    UPSERT_CTES,
    between,
    cleaned_cte,
    surrogate_keys_cte,
    usable,
    deduplicated_cte,
)

BACKFILL_DATABASE_CHUNKED = f"""
WITH {cleaned_cte()}, {deduplicated_cte(between("2025-01-20", "2025-02-28"))}, {UPSERT_CTES} FROM upserted
"""

DATABASE_EXTRACT_RANGE = f"""
SELECT * REPLACE ({SECONDS_TO_TIME} AS transaction_time), {LINE_TOTAL} AS total_amount
FROM sales_data WHERE {between("2024-11-01", "2024-12-31")} AND transaction_time IS NOT NULL
"""

DATABASE_APPEND_FACTS = f"""
WITH {usable()}, {surrogate_keys_cte()}
SELECT * FROM fact_sales
UNION ALL
SELECT {FACT_COLUMNS} FROM keyed ANTI JOIN fact_sales USING (transaction_id)
WHERE date_id IS NOT NULL AND time_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
"""

INCREMENT_DATABASE = table_loads_sql.INCREMENT_TABLE

INCREMENT_DATABASE_STAR = f"WITH {NEXT_DAY_MERGE_CTES} FROM merged"

JDBC_SCAN_DAY = "SELECT * FROM sales_data WHERE transaction_date = DATE '2024-12-20'"

JDBC_SCAN_RANGE = (
    f"SELECT * FROM sales_data WHERE {between('2024-10-01', '2025-01-31')}"
)

JDBC_UPSERT_BATCHED = table_loads_sql.UPSERT_BY_KEY

JDBC_BULK_APPEND = "SELECT * FROM fact_sales"
