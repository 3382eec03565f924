"""DuckDB SQL for building dimensions and looking up surrogate keys."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    FLEXIBLE_RAW_TIME,
    SECONDS_TO_TIME,
    DATE_PARTS,
    FACT_COLUMNS,
    SALES_COLUMNS,
    SALE_ORDER,
    PRODUCT_TEXT_COLUMNS,
    TIME_PARTS,
    surrogate_keys_cte,
    null_safe_equals,
    new_members_sql,
    usable,
)

_ALL_KEYS_RESOLVED = "date_id IS NOT NULL AND time_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL"
_LATEST_PRICES = f"""latest AS (
    SELECT {PRODUCT_TEXT_COLUMNS}, unit_price, true AS sold FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY {PRODUCT_TEXT_COLUMNS} ORDER BY transaction_date DESC, transaction_time DESC, transaction_id DESC) = 1)
SELECT stored.* REPLACE (if(sold, latest.unit_price, stored.unit_price) AS unit_price),
       if(sold AND latest.unit_price IS DISTINCT FROM stored.unit_price, 'updated', 'unchanged') AS change_kind
FROM dim_product stored LEFT JOIN latest ON {null_safe_equals("stored", "latest", PRODUCT_TEXT_COLUMNS)}
UNION ALL BY NAME
SELECT new_id AS product_id, latest.* EXCLUDE (sold), 'inserted' AS change_kind
FROM {new_members_sql("dim_product")} unseen JOIN latest ON {null_safe_equals("unseen", "latest", PRODUCT_TEXT_COLUMNS)}"""

DIM_PRODUCT_GET_OR_CREATE = f"""
WITH {usable()}
SELECT *, false AS is_new FROM dim_product
UNION ALL SELECT new_id, unit_price, {PRODUCT_TEXT_COLUMNS}, true FROM {new_members_sql("dim_product")}
"""

DIM_STORE_GET_OR_CREATE = f"""
WITH {usable()}
SELECT *, false AS is_new FROM dim_store
UNION ALL SELECT new_id, store_location, true FROM {new_members_sql("dim_store")}
"""

DIM_GET_OR_CREATE = f"""
WITH {usable()}
SELECT *, false AS is_new FROM dim_date
UNION ALL SELECT new_id, transaction_date, {DATE_PARTS}, true FROM {new_members_sql("dim_date")}
"""

DIM_PRODUCT_UPSERT = f"WITH {usable()}, {_LATEST_PRICES}"

DIM_UPSERT = f"""
WITH timed AS (SELECT * REPLACE (epoch({FLEXIBLE_RAW_TIME}::TIME)::INT AS transaction_time) FROM processed_sales),
{usable("timed")}, {_LATEST_PRICES}
"""

SMART_DIM_DATE = f"""
WITH {usable()}
SELECT DISTINCT strftime(transaction_date, '%Y%m%d')::INT AS date_key, transaction_date AS full_date,
       dayname(transaction_date) AS day_of_week, monthname(transaction_date) AS month_name,
       quarter(transaction_date)::INT AS quarter, year(transaction_date)::INT AS year
FROM usable
"""

SMART_DIM_TIME = f"""
WITH {usable()}
SELECT DISTINCT replace(transaction_time, ':', '')::INT AS time_key, transaction_time AS full_time, hour, minute
FROM (SELECT transaction_time, {TIME_PARTS} FROM usable)
"""

RESOLVE_FACT_KEYS = f"""
WITH timed AS (SELECT * REPLACE ({SECONDS_TO_TIME} AS transaction_time) FROM sales_data), {surrogate_keys_cte("timed")}
SELECT transaction_id, date_id, time_id, store_id, product_id, {_ALL_KEYS_RESOLVED} AS resolved FROM keyed
"""

RESOLVE_KEYS = f"""
WITH {usable()}, {surrogate_keys_cte()}
SELECT transaction_id,
       concat_ws(',', if(date_id IS NULL, 'not_in_dim_date', NULL), if(time_id IS NULL, 'not_in_dim_time', NULL),
                      if(store_id IS NULL, 'not_in_dim_store', NULL),
                      if(product_id IS NULL, 'not_in_dim_product', NULL)) AS reasons
FROM keyed WHERE NOT ({_ALL_KEYS_RESOLVED})
"""

ATTACH_SURROGATE_KEYS = f"WITH {usable()}, {surrogate_keys_cte()} SELECT {FACT_COLUMNS} FROM keyed WHERE {_ALL_KEYS_RESOLVED}"

SOURCE_ID_CROSSWALK = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY transaction_date, {SECONDS_TO_TIME}, transaction_id) AS place FROM sales_data
    WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_time IS NOT NULL),
versions AS (SELECT product_id, {PRODUCT_TEXT_COLUMNS}, unit_price, min(place) AS place FROM placed GROUP BY ALL)
SELECT product_id AS source_product_id,
       (SELECT min(product_id) FROM dim_product stored WHERE {null_safe_equals("stored", "versions", PRODUCT_TEXT_COLUMNS)})
           AS star_product_id,
       count(DISTINCT ({PRODUCT_TEXT_COLUMNS})) OVER (PARTITION BY product_id) AS product_count
FROM versions QUALIFY place = max(place) OVER (PARTITION BY product_id)
"""

MATCH_EXISTING_MEMBERS = f"""
SELECT *, (SELECT min(product_id) FROM dim_product stored WHERE {null_safe_equals("stored", "sold", PRODUCT_TEXT_COLUMNS)}) AS product_id
FROM (SELECT DISTINCT {PRODUCT_TEXT_COLUMNS} FROM sales_data) sold
"""

DISTINCT_MEMBERS = f"""
WITH {usable()}
SELECT store_id, store_location, {SALE_ORDER} FROM usable
QUALIFY row_number() OVER (PARTITION BY store_id, store_location ORDER BY {SALE_ORDER}) = 1
"""

SORTED_DENSE_KEYS = """
SELECT DISTINCT product_detail, dense_rank() OVER (ORDER BY product_detail) - 1 AS detail_id
FROM processed_sales WHERE product_detail IS NOT NULL
"""

FIRST_SEEN_KEYS = f"""
WITH {usable()},
firsts AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY product_id, unit_price, {PRODUCT_TEXT_COLUMNS} ORDER BY {SALE_ORDER}) = 1)
SELECT product_id, {PRODUCT_TEXT_COLUMNS}, unit_price, row_number() OVER (ORDER BY {SALE_ORDER}) AS product_key FROM firsts
"""

CONTINUE_KEY_SEQUENCE = f"""
WITH {usable()} SELECT new_id AS time_id, transaction_time, {TIME_PARTS} FROM {new_members_sql("dim_time")}
"""

DIM_DATE = f"WITH {usable()} SELECT DISTINCT transaction_date, {DATE_PARTS} FROM usable"

DIM_TIME = f"WITH {usable()} SELECT DISTINCT transaction_time, {TIME_PARTS} FROM usable"

DIM_STORE = f"WITH {usable()} SELECT DISTINCT store_id, store_location FROM usable"

DIM_PRODUCT = f"WITH {usable()} SELECT DISTINCT product_id, unit_price, {PRODUCT_TEXT_COLUMNS} FROM usable"

PROJECT_FACT = f"""
WITH {usable()}
SELECT transaction_id, transaction_date, transaction_time, store_id, product_id, transaction_qty, total_amount
FROM usable
"""

STAR_SPLIT = f"""
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM ({DIM_DATE})
UNION ALL SELECT 'dim_time', count(*) FROM ({DIM_TIME})
UNION ALL SELECT 'dim_store', count(*) FROM ({DIM_STORE})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT})
UNION ALL SELECT 'fact_sales', count(*) FROM ({PROJECT_FACT})
"""

JOIN_NATURAL_KEYS = f"""
WITH {usable()}
SELECT {SALES_COLUMNS}, dayname(transaction_date) AS weekday, hour(transaction_time::TIME)::INT AS hour FROM usable
"""

KEY_SCAN = f"""
SELECT 'dim_date' AS table_name, transaction_date::VARCHAR AS natural_key, min(date_id) AS member_id
FROM dim_date GROUP BY transaction_date
UNION ALL SELECT 'dim_time', transaction_time, min(time_id) FROM dim_time GROUP BY transaction_time
UNION ALL SELECT 'dim_store', coalesce(store_location, ''), min(store_id) FROM dim_store GROUP BY store_location
UNION ALL SELECT 'dim_product', concat_ws(' | ', {PRODUCT_TEXT_COLUMNS}), min(product_id) FROM dim_product GROUP BY {PRODUCT_TEXT_COLUMNS}
UNION ALL SELECT 'fact_sales', transaction_id, NULL FROM fact_sales
"""
