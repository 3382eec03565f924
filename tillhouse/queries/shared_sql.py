"""Shared expressions and common table expressions (CTEs) for the DuckDB reference queries.

The SQL is written for clarity, not for scale, and shares no logic with the Spark code that it validates.
"""

from __future__ import annotations

PRODUCT_TEXT_COLUMNS = "product_category, product_type, product_detail"
SALES_COLUMNS = (
    "transaction_id, transaction_date, transaction_time, transaction_qty, "
    f"store_id, store_location, product_id, unit_price, {PRODUCT_TEXT_COLUMNS}"
)
SALE_ORDER = "transaction_date, transaction_time, transaction_id"
FACT_COLUMNS = "transaction_id, date_id, time_id, store_id, product_id, transaction_qty, total_amount"
LINE_TOTAL = "(transaction_qty * unit_price::DECIMAL(28, 2))::DECIMAL(18, 2)"
WRAPPED_SECONDS = "(transaction_time % 86400 + 86400) % 86400"
SECONDS_TO_TIME = (
    f"strftime(TIMESTAMP '2000-01-01' + to_seconds({WRAPPED_SECONDS}), '%H:%M:%S')"
)
TIME_TO_SECONDS = "epoch(transaction_time::TIME)::INT"
MONTH_START = "date_trunc('month', transaction_date)::DATE"
DATE_PARTS = (
    "day(transaction_date)::INT AS day, month(transaction_date)::INT AS month, "
    "year(transaction_date)::INT AS year, dayname(transaction_date) AS weekday"
)
TIME_PARTS = (
    "hour(transaction_time::TIME)::INT AS hour, minute(transaction_time::TIME)::INT AS minute, "
    "second(transaction_time::TIME)::INT AS second"
)


def null_safe_equals(left: str, right: str, columns: str) -> str:
    """Build a null-safe join condition between two tables on the comma-separated `columns`."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def total(amount: str) -> str:
    """Build a decimal sum of `amount` that defaults to 0 for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def sales_metrics_sql(amount: str) -> str:
    """Build the `line_count`, `units` and `revenue` aggregate expressions."""
    return f"count(*) AS line_count, coalesce(sum(transaction_qty), 0)::BIGINT AS units, {total(amount)} AS revenue"


def between(start: str, end: str) -> str:
    """Build a predicate for `transaction_date` between `start` and `end`, inclusive."""
    return f"transaction_date BETWEEN DATE '{start}' AND DATE '{end}'"


def strict_date_sql(expr: str) -> str:
    """Build an expression that parses `expr` as a strict yyyy-MM-dd date, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END"


def is_valid_time_sql(expr: str) -> str:
    """Build a predicate that checks whether `expr` is a valid HH:mm:ss time."""
    return f"regexp_full_match({expr}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"


def number(column: str, max_digits: int) -> str:
    """Build an expression that parses a decimal with up to `max_digits` integer digits, or null if invalid."""
    matches_format = f"regexp_full_match({column}, ' *-?[0-9]{{1,{max_digits}}}([.][0-9]{{1,6}})? *')"
    return f"CASE WHEN {matches_format} THEN try_cast(trim({column}) AS DECIMAL(24, 6)) END"


def normalize_id_sql(column: str) -> str:
    """Build an expression that normalizes a raw ID to an integer string, or null if invalid."""
    return f"trunc({number(column, 18)})::BIGINT::VARCHAR"


RAW_DATE_PREFIX = "regexp_extract(trim(transaction_date, ' '), '^[^ T]*')"
RAW_DATE = strict_date_sql(RAW_DATE_PREFIX)
RAW_ID = f"{normalize_id_sql('transaction_id')} || strftime({RAW_DATE}, '_%Y%m%d')"
RAW_TIME = """
    CASE WHEN regexp_full_match(transaction_time, ' *([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2} *')
         THEN strftime(try_strptime(trim(transaction_time), '%H:%M:%S'), '%H:%M:%S') END"""
FLEXIBLE_RAW_TIME = """strftime(
    CASE WHEN regexp_full_match(transaction_time,
                                ' *([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9]([.][0-9]+)?)? *')
         THEN try_strptime(split_part(trim(transaction_time), '.', 1), ['%H:%M:%S', '%H:%M'])
         WHEN regexp_full_match(transaction_time, ' *(0?[1-9]|1[0-2])(:[0-5]?[0-9]){1,2} [AaPp][Mm] *')
         THEN try_strptime(upper(trim(transaction_time)), ['%I:%M:%S %p', '%I:%M %p']) END, '%H:%M:%S')"""
_CENTS = f"({number('unit_price', 6)} * 1500)"
RAW_PRICE = f"(if(abs({_CENTS}) % 2 = 0.5, trunc({_CENTS}), round({_CENTS})) * 0.01)::DECIMAL(18, 2)"


def cleaned_cte(
    source: str = "pos_export", time: str = RAW_TIME, date: str = RAW_DATE
) -> str:
    """Build the `cleaned` CTE: cleaned `source` rows with a valid date, with extra columns passed through."""
    return f"""cleaned AS (
    SELECT raw.* REPLACE (
        {normalize_id_sql("transaction_id")} || strftime({date}, '_%Y%m%d') AS transaction_id,
        {date} AS transaction_date,
        {time} AS transaction_time,
        trunc({number("transaction_qty", 6)})::INT AS transaction_qty,
        {normalize_id_sql("store_id")} AS store_id,
        coalesce(mapped_location, nullif(store_location, '')) AS store_location,
        {normalize_id_sql("product_id")} AS product_id,
        {RAW_PRICE} AS unit_price,
        nullif(product_category, '') AS product_category,
        nullif(product_type, '') AS product_type,
        nullif(product_detail, '') AS product_detail)
    FROM {source} raw LEFT JOIN location_map ON raw_location = nullif(store_location, '')
    WHERE {date} IS NOT NULL)"""


def deduplicated_cte(condition: str = "true", order: str = "row_seq DESC") -> str:
    """Build the `winners` CTE: filter `cleaned` by `condition`, then keep each transaction's first row by `order`."""
    return f"""winners AS (
    SELECT * FROM cleaned WHERE transaction_id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) = 1)"""


# `batch` holds the deduplicated rows in the operational schema; `upserted` is `sales_data` after upserting them.
UPSERT_CTES = f"""batch AS (
    SELECT {SALES_COLUMNS} FROM (SELECT * REPLACE ({TIME_TO_SECONDS} AS transaction_time) FROM winners)),
upserted AS (
    SELECT * FROM batch UNION ALL SELECT * FROM sales_data ANTI JOIN batch USING (transaction_id))"""

# `headers` has one row per landing file, `split_lines` one per data line, and `landed` one per loadable line.
LANDING_CTES = f"""delimited AS (
    SELECT file_name, line_no, line_text, line_no = min(line_no) OVER file AS is_header,
           if(contains(arg_min(line_text, line_no) OVER file, ';'), ';', ',') AS mark
    FROM landing_lines WINDOW file AS (PARTITION BY file_name)),
parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(if(is_header, regexp_replace(line_text, '^' || chr(65279), ''), line_text) || mark,
                           '("(?:[^"]|"")*"|[^' || mark || ']*)' || mark, 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM delimited),
headers AS (
    SELECT file_name, line_text, mark, list_transform(fields, lambda field: trim(field, ' ')) AS names,
           list_contains(names, 'transaction_date') AS accepted
    FROM parsed WHERE is_header),
split_lines AS (
    SELECT file_name, line_no, fields, names, accepted FROM parsed JOIN headers USING (file_name)
    WHERE NOT is_header AND parsed.line_text <> ''),
landed AS (
    SELECT file_name, line_no,
           {", ".join(f"nullif(fields[list_position(names, '{name}')], '') AS {name}" for name in SALES_COLUMNS.split(", "))}
    FROM split_lines WHERE accepted AND len(fields) <= len(names))"""

# Supported date formats, each mapped to its regex and `strptime` format.
_DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "yyyy/MM/dd": (r"\d{4}/\d\d/\d\d", "%Y/%m/%d"),
    "MM/dd/yyyy": (r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
    "M/d/yy": (r"\d\d?/\d\d?/\d\d", "%m/%d/%y"),
    "d MMM yyyy": (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
    "d-MMM-yy": (r"\d\d?-[A-Za-z]{3}-\d\d", "%d-%b-%y"),
    "MMMM d, yyyy": (r"[A-Za-z]+ \d\d?, \d{4}", "%B %d, %Y"),
}
_DATE_PARSE_CANDIDATES = ", ".join(
    f"{{'date_format': '{name}', 'day': "
    f"try_strptime(regexp_extract(trim(transaction_date, ' '), '^({regex})([ T]|$)', 1), '{strptime_format}')::DATE}}"
    for name, (regex, strptime_format) in _DATE_FORMATS.items()
)
_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*'
_FIELD_PATTERN = rf"""(?:{_QUOTED_FIELD_PATTERN}(?:"|$)|[^;\n]*)"""

# `exported` has one row per export file record; `dated` keeps the well-formed records and adds `sale_date`.
EXPORT_CTES = rf"""whole_files AS (
    SELECT file_name,
           regexp_replace(string_agg(line_text || chr(10), '' ORDER BY line_no), '^' || chr(65279), '') AS text
    FROM export_lines GROUP BY file_name),
listed AS (
    SELECT file_name,
           list_filter(regexp_extract_all(text, '({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*)(?:\n|$)', 1), lambda r: r <> '') AS texts
    FROM whole_files),
records AS (
    SELECT *, list_transform(regexp_extract_all(text || ';', '({_QUOTED_FIELD_PATTERN}"|[^;]*);', 1),
                             lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT file_name, unnest(texts) AS text, generate_subscripts(texts, 1) - 1 AS record_no FROM listed)),
judged AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(({_QUOTED_FIELD_PATTERN}"|[^;"][^;]*)?;)*{_QUOTED_FIELD_PATTERN}') THEN 'unclosed'
                   WHEN len(fields) > len(names) THEN 'overlong' WHEN len(fields) < len(names) THEN 'short'
                   ELSE 'ok' END AS status, if(status IN ('ok', 'short'), fields, []) AS kept
    FROM records JOIN (SELECT file_name, list_transform(fields, lambda name: trim(name, ' ')) AS names
                       FROM records WHERE record_no = 0) USING (file_name)
    WHERE record_no > 0 AND list_contains(names, 'transaction_date')),
exported AS (
    SELECT file_name, record_no, status,
           {", ".join(f"nullif(kept[list_position(names, '{name}')], '') AS {name}" for name in SALES_COLUMNS.split(", "))}
    FROM judged),
readings AS (
    SELECT *, unnest(list_filter([{_DATE_PARSE_CANDIDATES}], lambda found: year(found.day) > 0)[1])
    FROM exported WHERE status IN ('ok', 'short')),
dated AS (
    SELECT *, (day + to_years(if(date_format NOT LIKE '%yyyy%' AND year(day) < 2000, 100, 0)))::DATE AS sale_date
    FROM readings)"""


def usable(source: str = "sales_data", condition: str = "true") -> str:
    """Build the `usable` CTE: operational rows valid for the star schema, with HH:mm:ss times and line totals."""
    return f"""usable AS (
    SELECT * REPLACE ({SECONDS_TO_TIME} AS transaction_time), {LINE_TOTAL} AS total_amount FROM {source}
    WHERE transaction_date IS NOT NULL AND transaction_time IS NOT NULL AND transaction_qty IS NOT NULL
      AND {condition})"""


# Each dimension's surrogate key, natural key, and sort order for assigning keys to new members.
DIMENSIONS = {
    "dim_date": ("date_id", "transaction_date", "transaction_date"),
    "dim_time": ("time_id", "transaction_time", "transaction_time"),
    "dim_store": ("store_id", "store_location", SALE_ORDER),
    "dim_product": ("product_id", PRODUCT_TEXT_COLUMNS, SALE_ORDER),
}


def new_members_sql(dimension: str, max_id: str | None = None) -> str:
    """Build a subquery for the first `usable` row of each new dimension member, with surrogate key `new_id`."""
    surrogate_key, natural_key, order = DIMENSIONS[dimension]
    max_id = max_id or f"(SELECT coalesce(max({surrogate_key}), 0) FROM {dimension})"
    return f"""(
    SELECT *, {max_id} + row_number() OVER (ORDER BY {order}) AS new_id
    FROM (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY {natural_key} ORDER BY {SALE_ORDER}) = 1) firsts
    WHERE NOT EXISTS (SELECT 1 FROM {dimension} stored WHERE {null_safe_equals("firsts", "stored", natural_key)}))"""


def _member_ids_sql(dimension: str, extend: bool) -> str:
    surrogate_key, natural_key, _ = DIMENSIONS[dimension]
    existing_ids_sql = f"SELECT {natural_key}, min({surrogate_key}) AS id FROM {dimension} GROUP BY ALL"
    if not extend:
        return existing_ids_sql
    max_id = f"greatest((SELECT coalesce(max({surrogate_key}), 0) FROM {dimension}), (SELECT max({surrogate_key}) FROM fact_sales))"
    return f"{existing_ids_sql} UNION ALL SELECT {natural_key}, new_id FROM {new_members_sql(dimension, max_id)}"


def surrogate_keys_cte(source: str = "usable", extend: bool = False) -> str:
    """Build the `keyed` CTE: `source` with its four surrogate keys, generating keys for new members if `extend`."""
    key_columns = ", ".join(
        f"{name}_ids.id AS {surrogate_key}"
        for name, (surrogate_key, _, _) in DIMENSIONS.items()
    )
    joins = "\n    ".join(
        f"LEFT JOIN ({_member_ids_sql(name, extend)}) {name}_ids ON {null_safe_equals('sale', f'{name}_ids', natural_key)}"
        for name, (_, natural_key, _) in DIMENSIONS.items()
    )
    return f"keyed AS (SELECT sale.* EXCLUDE (store_id, product_id), {key_columns} FROM {source} sale\n    {joins})"


FLAT_STAR_CTE = """flat AS (
    SELECT * FROM fact_sales
    LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_time USING (time_id)
    LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_product USING (product_id))"""

_ENRICHED_FACT_COLUMNS = f"{FACT_COLUMNS}, transaction_date, transaction_time, store_location, {PRODUCT_TEXT_COLUMNS}"

# `added` holds the facts inserted by merging `usable` into the star schema; `merged` holds all facts after the merge.
STAR_MERGE_CTES = f"""{surrogate_keys_cte(extend=True)}, {FLAT_STAR_CTE},
added AS (SELECT {_ENRICHED_FACT_COLUMNS} FROM keyed ANTI JOIN fact_sales USING (transaction_id)),
merged AS (SELECT {_ENRICHED_FACT_COLUMNS} FROM flat UNION ALL SELECT * FROM added)"""

# The same merge, limited to the first date with valid rows after the latest date in the fact table.
NEXT_DAY_MERGE_CTES = f"""next_day AS (
    SELECT min(transaction_date) FROM sales_data
    WHERE transaction_time IS NOT NULL AND transaction_qty IS NOT NULL AND transaction_date >= (
        SELECT coalesce(max(transaction_date) + 1, DATE '2025-01-01') FROM fact_sales JOIN dim_date USING (date_id))),
{usable(condition="transaction_date = (FROM next_day)")}, {STAR_MERGE_CTES}"""


def snapshot_rows_cte(source: str = "processed_sales") -> str:
    """Build the `counted` CTE: the `source` rows that are valid for the snapshot star schema."""
    return f"""counted AS (
    SELECT * FROM {source}
    WHERE transaction_date IS NOT NULL AND {is_valid_time_sql("transaction_time")} AND transaction_qty IS NOT NULL
      AND store_id IS NOT NULL AND store_location IS NOT NULL AND product_id IS NOT NULL
      AND unit_price IS NOT NULL)"""


SNAPSHOT_FACTS = f"""
SELECT transaction_id, dense_rank() OVER (ORDER BY transaction_date) - 1 AS date_id,
       dense_rank() OVER (ORDER BY transaction_time) - 1 AS time_id, store_id, product_id,
       transaction_qty::DOUBLE AS transaction_qty, {LINE_TOTAL} AS total_amount
FROM counted"""

VALID_UPLOADS_CTE = f"""valid_uploads AS (
    SELECT * FROM bucket_rows
    QUALIFY bool_and((
        transaction_id IS NOT NULL AND {strict_date_sql("transaction_date")} IS NOT NULL
        AND {is_valid_time_sql("transaction_time")} AND transaction_qty IS NOT NULL AND store_id IS NOT NULL
        AND store_location IS NOT NULL AND product_id IS NOT NULL AND unit_price IS NOT NULL) IS TRUE
    ) OVER (PARTITION BY object_name, uploaded_at))"""
