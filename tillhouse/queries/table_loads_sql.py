"""DuckDB SQL for the operational table loads."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    FLEXIBLE_RAW_TIME,
    LANDING_CTES,
    LINE_TOTAL,
    UPSERT_CTES,
    between,
    cleaned_cte,
    sales_metrics_sql,
    total,
    deduplicated_cte,
)

_HIGH_WATERMARK = "(SELECT max(transaction_date) FROM sales_data)"
_NEXT_DAY = f"""transaction_date = (
    SELECT min(transaction_date) FROM cleaned
    WHERE transaction_id IS NOT NULL AND transaction_date >= coalesce({_HIGH_WATERMARK} + 1, DATE '2025-01-01'))"""

BACKFILL_TABLE = f"WITH {cleaned_cte()}, {deduplicated_cte(between('2025-01-10', '2025-06-30'))}, {UPSERT_CTES} FROM upserted"

INSERT_IF_ABSENT = f"""
WITH {cleaned_cte()}, {deduplicated_cte(between("2025-01-01", "2025-06-30"), order="row_seq")}, {UPSERT_CTES}
SELECT * FROM sales_data UNION ALL SELECT * FROM batch ANTI JOIN sales_data USING (transaction_id)
"""

INCREMENT_TABLE = (
    f"WITH {cleaned_cte()}, {deduplicated_cte(_NEXT_DAY)}, {UPSERT_CTES} FROM upserted"
)

CATCH_UP_TABLE = f"""
WITH {cleaned_cte(time=FLEXIBLE_RAW_TIME)}, {deduplicated_cte("transaction_date >= DATE '2025-01-01'")}, {UPSERT_CTES} FROM batch
"""

LOAD_LANDING_FOLDER = f"""
WITH {LANDING_CTES}, {cleaned_cte("landed")}, {deduplicated_cte(order="file_name DESC, line_no DESC")}, {UPSERT_CTES} FROM upserted
"""

BACKFILL_LATE_DAYS = f"""
WITH {cleaned_cte()},
stale AS (
    SELECT transaction_date AS sale_date, count(*) AS late_lines FROM cleaned
    WHERE transaction_id IS NOT NULL AND transaction_date <= {_HIGH_WATERMARK} AND received_at::DATE > {_HIGH_WATERMARK}
    GROUP BY ALL),
{deduplicated_cte("transaction_date IN (SELECT sale_date FROM stale)")}, {UPSERT_CTES},
known AS (SELECT * FROM batch SEMI JOIN sales_data USING (transaction_id)),
unknown AS (SELECT * FROM batch ANTI JOIN sales_data USING (transaction_id))
SELECT sale_date, late_lines,
       (SELECT count(*) FROM unknown WHERE transaction_date = sale_date) AS inserted,
       (SELECT count(*) FROM known WHERE transaction_date = sale_date) AS updated,
       (SELECT {total(LINE_TOTAL)} FROM sales_data WHERE transaction_date = sale_date) AS revenue_before,
       (SELECT {total(LINE_TOTAL)} FROM upserted WHERE transaction_date = sale_date) AS revenue_after
FROM stale
"""

DAILY_SUMMARY_REFRESH = f"""
WITH {cleaned_cte()}, {deduplicated_cte(between("2025-01-20", "2025-02-28"))}, {UPSERT_CTES}
SELECT transaction_date, store_location, {sales_metrics_sql(LINE_TOTAL)} FROM upserted GROUP BY ALL
"""

UPSERT_BY_KEY = f"""
WITH winners AS (
    SELECT * REPLACE ({FLEXIBLE_RAW_TIME} AS transaction_time,
                      store_id::VARCHAR AS store_id, product_id::VARCHAR AS product_id)
    FROM processed_sales),
{UPSERT_CTES}
FROM upserted
"""
