"""DuckDB SQL for each stream's final state, except the star merge, whose new surrogate keys depend on batching."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    FLEXIBLE_RAW_TIME,
    EXPORT_CTES,
    SALES_COLUMNS,
    LINE_TOTAL,
    RAW_DATE,
    SNAPSHOT_FACTS,
    UPSERT_CTES,
    VALID_UPLOADS_CTE,
    WRAPPED_SECONDS,
    cleaned_cte,
    sales_metrics_sql,
    normalize_id_sql,
    deduplicated_cte,
)

STREAM_UPSERT_TABLE = (
    f"WITH {cleaned_cte()}, {deduplicated_cte()}, {UPSERT_CTES} FROM upserted"
)

STREAM_INCREMENTAL_LOAD = (
    f"WITH {cleaned_cte()}, {deduplicated_cte()}, {UPSERT_CTES} FROM batch"
)

STREAM_TILL_EXPORT = f"""
WITH {EXPORT_CTES}, {cleaned_cte("dated", FLEXIBLE_RAW_TIME, "sale_date")}, {deduplicated_cte(order="file_name DESC, record_no DESC")},
{UPSERT_CTES} FROM upserted
"""

STREAM_FILE_ARRIVAL = f"""
WITH {VALID_UPLOADS_CTE},
counted AS (
    SELECT * FROM valid_uploads WHERE object_name = 'transformed.csv'
    QUALIFY uploaded_at = max(uploaded_at) OVER ())
{SNAPSHOT_FACTS}
"""

STREAM_RAW_ARCHIVE = f"""
SELECT {RAW_DATE} AS sale_date, count(*) AS line_count, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM pos_export GROUP BY ALL
"""

STREAM_DROP_RESENDS = f"SELECT DISTINCT {SALES_COLUMNS} FROM pos_export"

STREAM_HOURLY_REVENUE = f"""
SELECT store_id, transaction_date + to_hours({WRAPPED_SECONDS} // 3600) AS hour_start, {sales_metrics_sql(LINE_TOTAL)}
FROM sales_data WHERE transaction_date IS NOT NULL AND transaction_time IS NOT NULL GROUP BY ALL
"""

STREAM_CORRECTED_DAILY_TOTALS = f"""
WITH {cleaned_cte()}, {deduplicated_cte()}
SELECT transaction_date, product_category, {sales_metrics_sql(LINE_TOTAL)} FROM winners GROUP BY ALL
"""

STREAM_STORE_FEED_GAPS = f"""
WITH deliveries AS (
    SELECT {normalize_id_sql("store_id")} AS store_id, received_at, count(*) AS lines FROM pos_export GROUP BY ALL)
SELECT store_id, lag(received_at) OVER (PARTITION BY store_id ORDER BY received_at) AS silent_from,
       received_at AS resumed_at, lines AS lines_on_resume
FROM deliveries WHERE store_id IS NOT NULL QUALIFY resumed_at > silent_from + INTERVAL 24 HOUR
"""
