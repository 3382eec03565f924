"""DuckDB SQL for loading and maintaining the incremental and smart-key star schemas."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    DIMENSIONS,
    FACT_COLUMNS,
    FLAT_STAR_CTE,
    LINE_TOTAL,
    STAR_MERGE_CTES,
    MONTH_START,
    NEXT_DAY_MERGE_CTES,
    SALE_ORDER,
    PRODUCT_TEXT_COLUMNS,
    UPSERT_CTES,
    between,
    cleaned_cte,
    sales_metrics_sql,
    total,
    new_members_sql,
    usable,
    deduplicated_cte,
)

_NUMBERED_SALES_CTE = f"placed AS (SELECT *, row_number() OVER (ORDER BY {SALE_ORDER}) AS place FROM usable)"
_OUTCOMES_CTE = f"""outcomes AS (
    SELECT transaction_date, {LINE_TOTAL} AS amount,
           CASE WHEN transaction_time IS NULL OR transaction_qty IS NULL THEN 'rejected'
                WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'already_stored'
                ELSE 'inserted' END AS outcome
    FROM sales_data)"""
_DIMENSION_GROWTH = " UNION ALL ".join(
    f"SELECT '{name}', (SELECT count(*) FROM {name}), (SELECT count(*) FROM {new_members_sql(name)}), 0"
    for name in DIMENSIONS
)

BACKFILL_STAR_BULK = f"WITH {usable(condition=between('2024-09-15', '2024-12-31'))}, {STAR_MERGE_CTES} FROM merged"

BACKFILL_STAR_DAILY = f"""
WITH {_OUTCOMES_CTE},
days AS (
    SELECT unnest(generate_series(DATE '2024-09-15', DATE '2024-10-31', INTERVAL 1 DAY))::DATE AS load_date)
SELECT load_date, if(count(outcome) = 0, 'empty', 'loaded') AS status, count(outcome) AS extracted,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       {total("if(outcome = 'inserted', amount, NULL)")} AS inserted_amount
FROM days LEFT JOIN outcomes ON transaction_date = load_date GROUP BY load_date
"""

INCREMENT_STAR = f"WITH {NEXT_DAY_MERGE_CTES} FROM added"

CATCH_UP_STAR = f"""
WITH {usable(condition="transaction_date >= DATE '2025-01-01'")}, {_NUMBERED_SALES_CTE},
seen AS (
    SELECT *, min(place) OVER (PARTITION BY store_location) AS store_seen,
           min(place) OVER (PARTITION BY {PRODUCT_TEXT_COLUMNS}) AS product_seen
    FROM placed)
SELECT transaction_id,
       dense_rank() OVER (ORDER BY transaction_date) AS date_id,
       dense_rank() OVER (ORDER BY transaction_time) AS time_id,
       dense_rank() OVER (ORDER BY store_seen) AS store_id,
       dense_rank() OVER (ORDER BY product_seen) AS product_id,
       transaction_qty, total_amount, transaction_date, transaction_time, store_location, {PRODUCT_TEXT_COLUMNS},
       first_value(unit_price) OVER (PARTITION BY {PRODUCT_TEXT_COLUMNS} ORDER BY place) AS member_price
FROM seen
"""

STAR_MERGE = f"WITH {usable()}, {STAR_MERGE_CTES} SELECT {FACT_COLUMNS} FROM merged"

LOAD_COUNTS = f"""
WITH {_OUTCOMES_CTE}
SELECT count(*) AS extracted, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM outcomes WHERE {between("2024-09-01", "2025-01-31")}
"""

STAR_LOAD_RESTART = f"""
WITH {usable()},
growth(table_name, stored, new_members, new_facts) AS (
    {_DIMENSION_GROWTH}
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), 0,
           (SELECT count(*) FROM usable ANTI JOIN fact_sales USING (transaction_id)))
SELECT table_name, stored AS rows_before, stored + new_members AS rows_at_stop,
       stored + new_members + new_facts AS rows_after
FROM growth
"""

STAR_SMART_KEYS = f"""
WITH {usable()}, {_NUMBERED_SALES_CTE},
seen AS (
    SELECT *, min(place) OVER (PARTITION BY store_id, store_location) AS store_seen,
           min(place) OVER (PARTITION BY product_id, unit_price, {PRODUCT_TEXT_COLUMNS}) AS product_seen
    FROM placed)
SELECT transaction_id, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
       replace(transaction_time, ':', '')::INT AS time_key,
       dense_rank() OVER (ORDER BY store_seen) AS store_key,
       dense_rank() OVER (ORDER BY product_seen) AS product_key,
       transaction_qty, total_amount
FROM seen
"""

RAW_TO_STAR_REPORT = f"""
WITH {cleaned_cte()}, {deduplicated_cte(between("2025-01-01", "2025-06-30"))}, {UPSERT_CTES}, {usable("upserted")}, {STAR_MERGE_CTES}
SELECT {MONTH_START} AS month_start, store_location, {sales_metrics_sql("total_amount")} FROM merged GROUP BY ALL
"""

STAR_RESTATE_FACTS = f"""
WITH corrections AS (
    SELECT transaction_id, transaction_qty AS qty, {LINE_TOTAL} AS amount FROM sales_data WHERE amount IS NOT NULL)
SELECT transaction_id, date_id, time_id, store_id, product_id,
       coalesce(qty, fact.transaction_qty) AS transaction_qty, coalesce(amount, fact.total_amount) AS total_amount,
       qty IS NOT NULL AND (qty <> fact.transaction_qty OR amount IS DISTINCT FROM fact.total_amount) AS restated
FROM fact_sales fact LEFT JOIN corrections USING (transaction_id)
"""

MERGE_DUPLICATE_MEMBERS = f"""
WITH stores AS (SELECT store_id, min(store_id) OVER (PARTITION BY store_location) AS kept_store FROM dim_store),
products AS (SELECT product_id, min(product_id) OVER (PARTITION BY {PRODUCT_TEXT_COLUMNS}) AS kept_product FROM dim_product)
SELECT transaction_id, date_id, time_id, coalesce(kept_store, fact.store_id) AS store_id,
       coalesce(kept_product, fact.product_id) AS product_id, transaction_qty, total_amount,
       (kept_store <> fact.store_id OR kept_product <> fact.product_id) IS TRUE AS repointed
FROM fact_sales fact LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
"""

STAR_FLAT_EXTRACT = f"""
WITH {FLAT_STAR_CTE}
SELECT transaction_id, transaction_date, weekday, transaction_time, hour AS sale_hour, store_location, {PRODUCT_TEXT_COLUMNS},
       unit_price AS member_price, transaction_qty, total_amount
FROM flat
"""
