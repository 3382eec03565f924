"""DuckDB SQL for the standalone filter, projection, join and sort queries."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    SECONDS_TO_TIME,
    SALES_COLUMNS,
    RAW_ID,
    PRODUCT_TEXT_COLUMNS,
    between,
    cleaned_cte,
    deduplicated_cte,
)

FILTER_DATE_RANGE = (
    f"SELECT * FROM sales_data WHERE {between('2024-10-01', '2024-12-31')}"
)

EXCLUDE_DATE_RANGE = f"SELECT * FROM sales_data WHERE ({between('2024-10-01', '2024-12-31')}) IS NOT TRUE"

FILTER_CALENDAR_DAYS = """
SELECT * FROM pos_export WHERE received_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

DROP_INVALID_ROWS = """
SELECT * FROM sales_data
WHERE transaction_date IS NOT NULL AND transaction_time IS NOT NULL AND transaction_qty IS NOT NULL
"""

CONFORM_COLUMNS = """
SELECT transaction_id, NULL::DATE AS transaction_date, NULL::VARCHAR AS transaction_time, transaction_qty,
       store_id::VARCHAR AS store_id, NULL::VARCHAR AS store_location, product_id::VARCHAR AS product_id,
       NULL::DECIMAL(18, 2) AS unit_price, NULL::VARCHAR AS product_category, NULL::VARCHAR AS product_type,
       NULL::VARCHAR AS product_detail
FROM fact_sales
"""

ENFORCE_SCHEMA = (
    "SELECT * REPLACE (transaction_qty::DOUBLE AS transaction_qty) FROM fact_sales"
)

ANTI_JOIN_NEW_ROWS = (
    "SELECT * FROM sales_data ANTI JOIN fact_sales USING (transaction_id)"
)

DEDUPE_KEEP_LAST = f"WITH {cleaned_cte()}, {deduplicated_cte()} SELECT row_seq, {SALES_COLUMNS} FROM winners"

COUNT_DISTINCT_IDS = f"SELECT count(DISTINCT {RAW_ID}) AS transactions FROM pos_export"

UNION_BY_NAME = f"""
WITH {cleaned_cte()}
SELECT * REPLACE ({SECONDS_TO_TIME} AS transaction_time) FROM sales_data
UNION ALL BY NAME SELECT row_seq, {SALES_COLUMNS} FROM cleaned WHERE transaction_id IS NOT NULL
"""

SORT_CHRONOLOGICAL = """
SELECT * FROM processed_sales ORDER BY transaction_date NULLS LAST, transaction_time NULLS LAST, transaction_id
"""

SORT_DIMENSION = f"SELECT DISTINCT product_id, unit_price, {PRODUCT_TEXT_COLUMNS} FROM bucket_rows ORDER BY ALL NULLS FIRST"

PREVIEW = f"{SORT_CHRONOLOGICAL} LIMIT 5"
