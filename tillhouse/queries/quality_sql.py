"""DuckDB SQL for the data quality checks on sources and targets.

The name variant check has no SQL equivalent: DuckDB measures edit distance in bytes, not in code points.
"""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    DIMENSIONS,
    SALES_COLUMNS,
    LINE_TOTAL,
    RAW_DATE,
    RAW_ID,
    UPSERT_CTES,
    between,
    cleaned_cte,
    strict_date_sql,
    is_valid_time_sql,
    total,
    deduplicated_cte,
)

_FIELD_NAMES = SALES_COLUMNS.split(", ")
_BACKFILL_FILTER = between("2025-01-10", "2025-06-30")
_MALFORMED_CONDITIONS = {
    "transaction_date": f"transaction_date IS NOT NULL AND {strict_date_sql('transaction_date')} IS NULL",
    "transaction_time": f"NOT {is_valid_time_sql('transaction_time')}",
}
_COLUMN_CHECKS = " UNION ALL ".join(f"""
    SELECT object_name, uploaded_at, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(*) FILTER ({_MALFORMED_CONDITIONS.get(name, "false")}) AS malformed_rows
    FROM bucket_rows GROUP BY object_name, uploaded_at""" for name in _FIELD_NAMES[:8])
_CHANGED_COLUMNS = ", ".join(
    f"if(batch.{name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
    for name in _FIELD_NAMES[1:]
)

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {name} AS top_value, count(*) AS top_count FROM pos_export WHERE {name} IS NOT NULL
        GROUP BY ALL ORDER BY top_count DESC, top_value LIMIT 1)
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_count, count(DISTINCT {name}) AS distinct_count,
           max(length({name}))::INT AS max_length, (SELECT top_value FROM top) AS top_value,
           coalesce((SELECT top_count FROM top), 0) AS top_count
    FROM pos_export)""" for name in _FIELD_NAMES)

RESENT_TRANSACTIONS = f"""
WITH {cleaned_cte()}
SELECT transaction_id, count(*) AS copies, count(DISTINCT ({SALES_COLUMNS})) AS versions,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
       last(transaction_qty ORDER BY row_seq) AS kept_qty, last(unit_price ORDER BY row_seq) AS kept_price
FROM cleaned WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING copies > 1
"""

LATE_ARRIVAL_REPORT = f"""
WITH delays AS (SELECT received_at, {RAW_DATE} AS sale_date, received_at::DATE - sale_date AS delay FROM pos_export)
SELECT sale_date, count(*) AS line_count, count(*) FILTER (delay >= 1) AS late_lines,
       max(delay)::INT AS max_delay_days,
       list_sort(list(delay))[(99 * count(*) + 99) // 100]::INT AS p99_delay_days,
       max(received_at) AS last_received_at
FROM delays WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

UPLOAD_SCHEMA_CHECK = f"""
SELECT *, sum(null_rows + malformed_rows) OVER (PARTITION BY object_name, uploaded_at) = 0 AS upload_ok
FROM ({_COLUMN_CHECKS})
"""

STRICT_DATETIME = f"""
WITH judged AS (
    SELECT *, min(least({", ".join(f"if({condition}, {name}, NULL)" for name, condition in _MALFORMED_CONDITIONS.items())}))
              OVER (PARTITION BY object_name, uploaded_at) AS upload_fault
    FROM bucket_rows)
SELECT * REPLACE ({strict_date_sql("transaction_date")} AS transaction_date,
                  if({is_valid_time_sql("transaction_time")}, transaction_time, NULL) AS transaction_time)
FROM judged
"""

LOAD_ROW_COUNTS = f"""
WITH lines AS (SELECT row_seq, {RAW_ID} AS id, {RAW_DATE} AS transaction_date FROM pos_export),
outcomes AS (
    SELECT CASE WHEN transaction_date IS NULL THEN 'bad_date'
                WHEN NOT {_BACKFILL_FILTER} THEN 'out_of_range'
                WHEN id IS NULL THEN 'no_id'
                WHEN row_seq < max(row_seq) OVER (PARTITION BY id) THEN 'superseded'
                WHEN id IN (SELECT transaction_id FROM sales_data) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM lines)
SELECT count(*) AS extracted, count(*) FILTER (outcome = 'bad_date') AS bad_date,
       count(*) FILTER (outcome = 'out_of_range') AS out_of_range, count(*) FILTER (outcome = 'no_id') AS no_id,
       count(*) FILTER (outcome = 'superseded') AS superseded, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'inserted') AS inserted, (SELECT count(*) FROM sales_data) AS stored_before,
       (SELECT count(*) FROM sales_data) + inserted AS stored_after
FROM outcomes
"""

UPSERT_CHANGE_FEED = f"""
WITH {cleaned_cte()}, {deduplicated_cte(_BACKFILL_FILTER)}, {UPSERT_CTES}
SELECT batch.transaction_id, if(stored.transaction_id IS NULL, 'insert', 'update') AS change_kind,
       if(change_kind = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
       stored.amount AS old_amount, batch.amount AS new_amount
FROM (SELECT *, {LINE_TOTAL} AS amount FROM batch) batch
LEFT JOIN (SELECT *, {LINE_TOTAL} AS amount FROM sales_data) stored ON stored.transaction_id = batch.transaction_id
WHERE changed_columns IS DISTINCT FROM ''
"""

RECONCILE_TABLE_STAR = f"""
WITH table_side AS (
    SELECT transaction_id, transaction_date AS table_date, transaction_qty AS table_qty, {LINE_TOTAL} AS table_amount
    FROM sales_data WHERE {between("2024-09-01", "2024-09-30")}),
star_side AS (
    SELECT transaction_id, transaction_date AS star_date, transaction_qty AS star_qty, total_amount AS star_amount
    FROM fact_sales JOIN dim_date USING (date_id) WHERE {between("2024-09-01", "2024-09-30")})
SELECT transaction_id,
       CASE WHEN star_date IS NULL THEN 'missing_in_star' WHEN table_date IS NULL THEN 'missing_in_table'
            ELSE 'different' END AS status,
       table_date, star_date, table_qty, star_qty, table_amount, star_amount
FROM table_side FULL JOIN star_side USING (transaction_id)
WHERE table_date IS DISTINCT FROM star_date OR table_qty IS DISTINCT FROM star_qty
   OR table_amount IS DISTINCT FROM star_amount
"""

RECONCILE_FILE_TABLE = f"""
WITH sides AS (
    SELECT transaction_date, transaction_id, true AS in_file, {LINE_TOTAL} AS amount FROM processed_sales
    UNION ALL SELECT transaction_date, transaction_id, false, {LINE_TOTAL} FROM sales_data),
matched AS (SELECT *, count(*) OVER (PARTITION BY transaction_date, transaction_id) = 1 AS alone FROM sides)
SELECT transaction_date, count(*) FILTER (in_file) AS file_rows, count(*) FILTER (NOT in_file) AS table_rows,
       {total("if(in_file, amount, 0)")} AS file_revenue, {total("if(in_file, 0, amount)")} AS table_revenue,
       count(*) FILTER (alone AND in_file) AS only_in_file, count(*) FILTER (alone AND NOT in_file) AS only_in_table,
       NOT bool_or(alone) AND file_revenue = table_revenue AS in_step
FROM matched GROUP BY transaction_date
"""

STAR_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension_name, (SELECT count(*) FROM {name}) AS member_rows,
           (SELECT count(*) - count(DISTINCT row({natural_key})) FROM {name}) AS duplicate_rows,
           (SELECT count(*) FROM {name} ANTI JOIN fact_sales USING ({surrogate_key})) AS unused_rows,
           count(*) AS orphan_facts, count(DISTINCT {surrogate_key}) AS orphan_ids,
           {total("total_amount")} AS orphan_amount
    FROM fact_sales ANTI JOIN {name} USING ({surrogate_key})"""
    for name, (surrogate_key, natural_key, _) in DIMENSIONS.items()
)

STORE_MISSING_DAYS = """
WITH store_days AS (
    SELECT DISTINCT store_id, transaction_date FROM sales_data
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL),
runs AS (
    SELECT store_id, lag(transaction_date) OVER (PARTITION BY store_id ORDER BY transaction_date) + 1 AS gap_start,
           transaction_date - 1 AS gap_end
    FROM store_days QUALIFY gap_start <= gap_end)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       (SELECT count(DISTINCT transaction_date)::INT FROM store_days
        WHERE transaction_date BETWEEN gap_start AND gap_end) AS chain_open_days
FROM runs
"""

LINE_NUMBER_GAPS = rf"""
WITH parts AS (
    SELECT regexp_replace(transaction_id, '.*_(....)(..)(..)', '\1-\2-\3') AS iso_text,
           try_cast(split_part(transaction_id, '_', 1) AS BIGINT) AS line_number
    FROM sales_data WHERE regexp_full_match(transaction_id, '[0-9]{{1,18}}_[0-9]{{8}}')),
numbers AS (SELECT DISTINCT {strict_date_sql("iso_text")} AS sale_date, line_number FROM parts)
SELECT sale_date, lag(line_number) OVER (PARTITION BY sale_date ORDER BY line_number) + 1 AS first_missing,
       line_number - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM numbers WHERE sale_date IS NOT NULL QUALIFY missing_count > 0
"""

SIZE_PRICE_BAND_CHECK = """
WITH bands(size_tier, low, high) AS (VALUES ('Sm', 30, 45), ('Rg', 37.5, 60), ('Lg', 45, 75), ('other', 30, 75)),
sized AS (
    SELECT *, CASE WHEN product_detail LIKE '%Sm%' THEN 'Sm' WHEN product_detail LIKE '%Rg%' THEN 'Rg'
                   WHEN product_detail LIKE '%Lg%' THEN 'Lg' ELSE 'other' END AS size_tier
    FROM sales_data WHERE unit_price IS NOT NULL)
SELECT product_category, size_tier, count(*) AS line_count, count(*) FILTER (unit_price < low) AS below_band,
       count(*) FILTER (unit_price > high) AS above_band, min(unit_price) AS min_price, max(unit_price) AS max_price
FROM sized JOIN bands USING (size_tier) GROUP BY ALL
"""

PRODUCT_ID_FAMILIES = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT product_id, product_detail FROM sales_data
    WHERE product_id IS NOT NULL AND product_detail IS NOT NULL),
links AS (SELECT DISTINCT a.product_id, b.product_id AS other FROM pairs a JOIN pairs b USING (product_detail)),
reached AS (
    SELECT product_id, other FROM links
    UNION SELECT reached.product_id, links.other FROM reached JOIN links ON links.product_id = reached.other),
members AS (SELECT product_id, min(other) AS family_id, count(*) AS family_ids FROM reached GROUP BY product_id),
details AS (
    SELECT family_id, count(DISTINCT product_detail) AS family_details
    FROM pairs JOIN members USING (product_id) GROUP BY family_id)
SELECT * FROM members JOIN details USING (family_id)
"""
