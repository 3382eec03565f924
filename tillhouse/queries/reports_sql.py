"""DuckDB SQL for the dashboard reports."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    FLAT_STAR_CTE,
    LINE_TOTAL,
    MONTH_START,
    PRODUCT_TEXT_COLUMNS,
    WRAPPED_SECONDS,
    sales_metrics_sql,
    total,
)

_HAS_RECEIPT_KEY = "store_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_time IS NOT NULL"
_PURCHASES_CTE = f"""purchases AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, transaction_date, {WRAPPED_SECONDS}) AS receipt,
           product_detail AS product
    FROM sales_data WHERE {_HAS_RECEIPT_KEY} AND product_detail IS NOT NULL AND transaction_qty > 0)"""

SALES_KPI_ROLLUP = f"""
WITH {FLAT_STAR_CTE}
SELECT grouping(month_start, store_location, product_category)::INT AS rollup_level,
       month_start, store_location, product_category, {sales_metrics_sql("total_amount")},
       avg(total_amount) AS avg_line_amount
FROM (SELECT *, {MONTH_START} AS month_start FROM flat)
GROUP BY CUBE (month_start, store_location, product_category) HAVING count(*) > 0
"""

STORE_MONTH_GROWTH = f"""
WITH months AS (
    SELECT store_location, {MONTH_START} AS month_start, {total("total_amount")} AS revenue
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_store USING (store_id)
    WHERE store_location IS NOT NULL GROUP BY ALL)
SELECT months.*, earlier.revenue AS previous_revenue,
       CASE WHEN earlier.revenue > 0 THEN (months.revenue - earlier.revenue)::DOUBLE / earlier.revenue END AS growth,
       rank() OVER (PARTITION BY months.month_start ORDER BY months.revenue DESC)::INT AS month_rank
FROM months LEFT JOIN months earlier
  ON earlier.store_location = months.store_location AND earlier.month_start = months.month_start - INTERVAL 1 MONTH
"""

WEEKDAY_HOUR_HEATMAP = f"""
WITH facts AS (
    SELECT dayname(transaction_date) AS weekday, hour AS sale_hour, transaction_qty, total_amount,
           count(DISTINCT transaction_date) OVER (PARTITION BY dayname(transaction_date)) AS days
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_time USING (time_id))
SELECT weekday, sale_hour, {sales_metrics_sql("total_amount")}, max(days) AS trading_days,
       revenue::DOUBLE / trading_days AS revenue_per_day
FROM facts GROUP BY weekday, sale_hour
"""

TOP_PRODUCTS_PER_STORE = f"""
WITH products AS (
    SELECT store_location, {PRODUCT_TEXT_COLUMNS}, {sales_metrics_sql("total_amount")}
    FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
    WHERE store_location || product_category || product_type || product_detail IS NOT NULL GROUP BY ALL)
SELECT store_location,
       row_number() OVER (PARTITION BY store_location ORDER BY revenue DESC, {PRODUCT_TEXT_COLUMNS})::INT AS product_rank,
       {PRODUCT_TEXT_COLUMNS}, units, revenue
FROM products QUALIFY product_rank <= 5
"""

PRICE_DRIFT_BY_PRODUCT = f"""
SELECT product_id, {MONTH_START} AS month_start, sum(transaction_qty)::BIGINT AS units, {total("total_amount")} AS revenue,
       revenue::DOUBLE / units AS charged_price, unit_price AS member_price,
       (revenue - units * unit_price)::DECIMAL(38, 2) AS revenue_gap
FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_product USING (product_id)
WHERE transaction_qty > 0 AND total_amount IS NOT NULL GROUP BY product_id, month_start, unit_price
"""

DAILY_SALES_TREND = f"""
WITH traded AS (
    SELECT store_id, transaction_date AS sale_date, {sales_metrics_sql(LINE_TOTAL)} FROM sales_data
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM traded GROUP BY store_id),
days AS (
    SELECT store_id, sale_date, coalesce(line_count, 0) AS line_count, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN traded USING (store_id, sale_date))
SELECT *, avg(revenue) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING) AS avg_revenue_7d,
       sum(revenue) OVER (PARTITION BY store_id, date_trunc('month', sale_date) ORDER BY sale_date) AS month_to_date
FROM days
"""

STORE_DAY_ANOMALIES = f"""
WITH days AS (
    SELECT store_id, transaction_date AS sale_date, {total(LINE_TOTAL)} AS revenue, (revenue * 100)::DOUBLE AS cents
    FROM sales_data WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL AND {LINE_TOTAL} IS NOT NULL
    GROUP BY store_id, transaction_date),
centred AS (
    SELECT *, (count(*) OVER peers)::INT AS peer_days, median(cents) OVER peers AS middle
    FROM days WINDOW peers AS (PARTITION BY store_id, dayofweek(sale_date))),
spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS deviation
    FROM centred)
SELECT store_id, sale_date, revenue, peer_days, middle / 100 AS median_revenue, deviation / 100 AS median_deviation,
       (cents - middle) / deviation AS score
FROM spread WHERE peer_days >= 8 AND deviation > 0 AND abs(cents - middle) > 5 * deviation
"""

PRODUCT_PRICE_HISTORY = f"""
WITH daily AS (
    SELECT {PRODUCT_TEXT_COLUMNS}, transaction_date, unit_price FROM sales_data
    WHERE transaction_date IS NOT NULL AND unit_price IS NOT NULL GROUP BY {PRODUCT_TEXT_COLUMNS}, transaction_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY {PRODUCT_TEXT_COLUMNS}, transaction_date ORDER BY count(*) DESC, unit_price DESC) = 1),
changes AS (
    SELECT * FROM daily
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY {PRODUCT_TEXT_COLUMNS} ORDER BY transaction_date))
SELECT {PRODUCT_TEXT_COLUMNS}, (row_number() OVER product)::INT AS version_no, unit_price, transaction_date AS valid_from,
       lead(transaction_date) OVER product - 1 AS valid_to
FROM changes WINDOW product AS (PARTITION BY {PRODUCT_TEXT_COLUMNS} ORDER BY transaction_date)
"""

PRODUCT_REVENUE_PARETO = f"""
WITH products AS (SELECT {PRODUCT_TEXT_COLUMNS}, {total(LINE_TOTAL)} AS revenue FROM sales_data GROUP BY ALL HAVING revenue > 0)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       revenue::DOUBLE / sum(revenue) OVER (PARTITION BY product_category) AS category_share,
       (sum(revenue) OVER (ORDER BY revenue DESC))::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM products
"""

RECEIPT_KPIS = f"""
WITH each_receipt AS (
    SELECT store_id, transaction_date, count(*) AS lines, sum({LINE_TOTAL})::DOUBLE AS amount FROM sales_data
    WHERE {_HAS_RECEIPT_KEY} AND {LINE_TOTAL} IS NOT NULL GROUP BY store_id, transaction_date, {WRAPPED_SECONDS})
SELECT store_id, {MONTH_START} AS month_start, count(*) AS receipts, count(*) FILTER (lines > 1) AS multi_line_receipts,
       avg(lines) AS avg_lines, avg(amount) AS avg_value, median(amount) AS median_value
FROM each_receipt GROUP BY ALL
"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_PURCHASES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS receipts FROM purchases)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_receipts,
       a.receipts AS receipts_a, b.receipts AS receipts_b,
       count(*)::DOUBLE * (SELECT max(receipt) FROM purchases) / (a.receipts * b.receipts) AS lift
FROM counted a JOIN counted b ON a.receipt = b.receipt AND a.product < b.product
GROUP BY a.product, b.product, a.receipts, b.receipts HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_PURCHASES_CTE},
needed AS (SELECT greatest(3, (max(receipt) + 1999) // 2000) FROM purchases),
held AS (
    SELECT receipt, [product] AS products FROM purchases
    QUALIFY count(*) OVER (PARTITION BY product) >= (FROM needed)
    UNION ALL
    SELECT receipt, list_append(products, product) FROM held JOIN purchases USING (receipt)
    WHERE product > products[-1] QUALIFY count(*) OVER (PARTITION BY products, product) >= (FROM needed))
SELECT products, len(products)::INT AS set_size, count(*) AS receipts FROM held GROUP BY products
"""
