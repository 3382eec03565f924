"""DuckDB SQL for the snapshot star schema."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    DATE_PARTS,
    SALES_COLUMNS,
    LINE_TOTAL,
    MONTH_START,
    SNAPSHOT_FACTS,
    PRODUCT_TEXT_COLUMNS,
    TIME_PARTS,
    between,
    cleaned_cte,
    snapshot_rows_cte,
    sales_metrics_sql,
    total,
    deduplicated_cte,
)

_MONTHLY_SALES = f"""
SELECT {MONTH_START} AS month_start, store_id::BIGINT AS store_id, {sales_metrics_sql(LINE_TOTAL)} FROM counted GROUP BY ALL"""

STAR_SNAPSHOT = f"WITH {snapshot_rows_cte()} {SNAPSHOT_FACTS}"

RAW_TO_SNAPSHOT_REPORT = f"""
WITH {cleaned_cte()}, {deduplicated_cte(between("2025-01-01", "2025-06-30"))},
read_back AS (SELECT * REPLACE (nullif(store_location, '') AS store_location) FROM winners),
{snapshot_rows_cte("read_back")} {_MONTHLY_SALES}
"""

DAILY_UPLOAD_TO_WAREHOUSE = f"""
WITH {cleaned_cte()},
{deduplicated_cte("(transaction_date <= (SELECT max(transaction_date) FROM processed_sales)) IS NOT TRUE")},
added AS (SELECT {SALES_COLUMNS}, dense_rank() OVER (ORDER BY transaction_date) AS run FROM winners),
files AS (
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in f"store_location, {PRODUCT_TEXT_COLUMNS}".split(", "))})
    FROM (SELECT *, 0 AS run FROM processed_sales UNION ALL FROM added) JOIN range(1, 4) runs(round_no)
    ON run <= round_no QUALIFY run = max(run) OVER (PARTITION BY round_no, transaction_id)),
{snapshot_rows_cte("files")},
runs AS (
    SELECT number::INT AS round_no, (SELECT min(transaction_date) FROM added WHERE run = number) AS day_loaded,
           (SELECT count(*) FROM files WHERE files.round_no = number) AS file_rows
    FROM range(1, 4) numbers(number))
SELECT round_no, day_loaded, file_rows,
       count(run) AS upload_rows, count(run) AS fact_rows, {total(LINE_TOTAL)} AS revenue,
       count(DISTINCT transaction_date) AS date_rows, count(DISTINCT transaction_time) AS time_rows,
       count(DISTINCT (store_id, store_location)) FILTER (run >= 0) AS store_rows,
       count(DISTINCT (product_id, unit_price, {PRODUCT_TEXT_COLUMNS})) FILTER (run >= 0) AS product_rows
FROM runs LEFT JOIN counted USING (round_no) GROUP BY ALL
"""

TRUNCATE_LOAD = f"""
WITH {snapshot_rows_cte()}
SELECT 'dim_date' AS table_name, count(DISTINCT transaction_date) AS row_count FROM counted
UNION ALL SELECT 'dim_time', count(DISTINCT transaction_time) FROM counted
UNION ALL SELECT 'dim_store', count(DISTINCT (store_id, store_location)) FROM counted
UNION ALL SELECT 'dim_product', count(DISTINCT (product_id, unit_price, {PRODUCT_TEXT_COLUMNS})) FROM counted
UNION ALL SELECT 'fact_sales', count(*) FROM counted
"""

ENSURE_TABLES = f"WITH {snapshot_rows_cte()} {_MONTHLY_SALES}"

SNAPSHOT_DIM_DATE = f"""
WITH {snapshot_rows_cte()}
SELECT row_number() OVER (ORDER BY transaction_date) - 1 AS date_id, transaction_date, {DATE_PARTS}
FROM (SELECT DISTINCT transaction_date FROM counted)
"""

SNAPSHOT_DIM_TIME = f"""
WITH {snapshot_rows_cte()}
SELECT row_number() OVER (ORDER BY transaction_time) - 1 AS time_id, transaction_time, {TIME_PARTS}
FROM (SELECT DISTINCT transaction_time FROM counted)
"""

SNAPSHOT_DIM_STORE = f"WITH {snapshot_rows_cte()} SELECT DISTINCT store_id, store_location FROM counted ORDER BY store_id"

SNAPSHOT_DIM_PRODUCT = f"""
WITH {snapshot_rows_cte()} SELECT DISTINCT product_id, unit_price, {PRODUCT_TEXT_COLUMNS} FROM counted ORDER BY product_id
"""
