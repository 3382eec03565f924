"""DuckDB SQL for the column expressions. Seeded random queries are omitted because DuckDB lacks their hash function."""

from __future__ import annotations

from tillhouse.queries import shared_sql as shared

COERCE_DATE = f"SELECT row_seq, {shared.RAW_DATE} AS sale_date FROM pos_export"

NORMALIZE_TIME = f"SELECT row_seq, {shared.RAW_TIME} AS sale_time FROM pos_export"

COERCE_TIME = f"SELECT row_seq, {shared.FLEXIBLE_RAW_TIME} AS sale_time FROM pos_export"

NORMALIZE_IDS = f"""
SELECT row_seq, {shared.normalize_id_sql("transaction_id")} AS transaction_id, {shared.normalize_id_sql("store_id")} AS store_id,
       {shared.normalize_id_sql("product_id")} AS product_id
FROM pos_export
"""

COMPOSITE_ID = f"SELECT row_seq, {shared.RAW_ID} AS transaction_id FROM pos_export"

CONVERT_CURRENCY = f"SELECT row_seq, {shared.RAW_PRICE} AS unit_price FROM pos_export"

REMAP_VALUES = """
SELECT row_seq, coalesce(mapped_location, store_location) AS store_location
FROM pos_export LEFT JOIN location_map ON raw_location = store_location
"""

DURATION_TO_TIME = (
    f"SELECT transaction_id, {shared.SECONDS_TO_TIME} AS sale_time FROM sales_data"
)

FORMAT_DATE = "SELECT transaction_id, strftime(transaction_date, '%Y-%m-%d') AS date_text FROM sales_data"

DATE_PARTS = f"SELECT transaction_id, {shared.DATE_PARTS} FROM sales_data"

MONTH_QUARTER = """
SELECT transaction_id, monthname(transaction_date) AS month_name, quarter(transaction_date)::INT AS quarter
FROM sales_data
"""

TIME_PARTS = f"""
SELECT transaction_id, {shared.TIME_PARTS}
FROM (SELECT transaction_id, {shared.SECONDS_TO_TIME} AS transaction_time FROM sales_data)
"""

SMART_DATE_KEY = "SELECT transaction_id, strftime(transaction_date, '%Y%m%d')::INT AS date_key FROM sales_data"

SMART_TIME_KEY = f"SELECT transaction_id, replace({shared.SECONDS_TO_TIME}, ':', '')::INT AS time_key FROM sales_data"

LINE_TOTAL = (
    f"SELECT transaction_id, {shared.LINE_TOTAL} AS total_amount FROM sales_data"
)

CAST_MEASURES = f"SELECT transaction_id, transaction_qty, {shared.LINE_TOTAL}::DOUBLE AS total_amount FROM sales_data"
