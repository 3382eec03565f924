"""DuckDB SQL for the cleaning queries."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    FLEXIBLE_RAW_TIME,
    RAW_DATE_PREFIX,
    EXPORT_CTES,
    SALES_COLUMNS,
    LANDING_CTES,
    RAW_DATE,
    RAW_TIME,
    between,
    cleaned_cte,
    strict_date_sql,
    number,
)

CLEAN_SALES = f"""
WITH {cleaned_cte()}
SELECT row_seq, {SALES_COLUMNS} FROM cleaned WHERE {between("2025-01-01", "2025-06-30")}
"""

COERCE_DATE_TIME = rf"""
WITH rewritten AS (
    SELECT *, regexp_replace(regexp_replace({RAW_DATE_PREFIX}, '^(....)/(..)/(..)$', '\1-\2-\3'),
                             '^(..)/(..)/(....)$', '\3-\1-\2') AS iso_text
    FROM pos_export)
SELECT row_seq, {strict_date_sql("iso_text")} AS sale_date, {FLEXIBLE_RAW_TIME} AS sale_time,
       sale_date + sale_time::TIME AS sold_at
FROM rewritten
"""

QUARANTINE_ROWS = f"""
SELECT row_seq,
       concat_ws(',', if({number("transaction_id", 18)} IS NULL, 'bad_id', NULL),
                      if({RAW_DATE} IS NULL, 'bad_date', NULL),
                      if({RAW_TIME} IS NULL, 'bad_time', NULL),
                      if({number("transaction_qty", 6)} IS NULL, 'bad_quantity', NULL)) AS reasons,
       {SALES_COLUMNS}
FROM pos_export WHERE reasons <> ''
"""

PREVIEW_EXPORT = (
    f"SELECT row_seq, {SALES_COLUMNS} FROM pos_export ORDER BY row_seq LIMIT 5"
)

CSV_SCAN = f"""
SELECT row_seq, {", ".join(f"nullif({name}, '') AS {name}" for name in SALES_COLUMNS.split(", "))} FROM pos_export
"""

TILL_EXPORT_RECORDS = f"WITH {EXPORT_CTES} FROM exported"

EXPORT_DAY_COVERAGE = f"""
WITH {EXPORT_CTES} SELECT file_name, date_format, sale_date, count(*) AS record_count FROM dated GROUP BY ALL
"""

CSV_SCAN_DETECT = f"WITH {LANDING_CTES} SELECT file_name, {SALES_COLUMNS} FROM landed"

CSV_FILE_CHECK = f"""
WITH {LANDING_CTES},
shapes AS (
    SELECT file_name, count(*) AS data_lines,
           count(*) FILTER (len(fields) < len(names)) AS short_lines,
           count(*) FILTER (len(fields) > len(names)) AS long_lines
    FROM split_lines GROUP BY file_name)
SELECT file_name, mark AS field_delimiter, len(names)::INT AS column_count,
       coalesce(array_to_string([name FOR name IN {SALES_COLUMNS.split(", ")} IF name NOT IN names], ','), '')
           AS missing_columns,
       len([name FOR name IN names IF name NOT IN {SALES_COLUMNS.split(", ")}])::INT AS extra_columns,
       accepted, coalesce(data_lines, 0) AS data_lines,
       if(accepted, coalesce(short_lines, 0), NULL) AS short_lines,
       if(accepted, coalesce(long_lines, 0), NULL) AS long_lines
FROM headers LEFT JOIN shapes USING (file_name)
"""

TRIM_HEADERS = f"""
WITH {LANDING_CTES}
SELECT file_name, unnest(range(len(names)))::INT AS column_no, unnest(names) AS column_name FROM headers
"""

REQUIRE_COLUMNS = f"""
WITH {LANDING_CTES} SELECT file_name, line_text, 'no_date_column' AS reasons FROM headers WHERE NOT accepted
"""
