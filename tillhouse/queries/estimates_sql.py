"""DuckDB SQL for the estimates with exact results. The others are tested against their error bounds."""

from __future__ import annotations

APPROX_FREQUENT_PRODUCTS = """
SELECT product_detail, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM pos_export WHERE product_detail <> '' GROUP BY product_detail QUALIFY 100 * approx_lines >= total_lines
"""

PRICE_ELASTICITY_BY_CATEGORY = """
WITH weekly AS (
    SELECT product_category, product_id, date_trunc('week', transaction_date) AS week_start,
           sum(transaction_qty) AS units, sum(total_amount) AS amount
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_product USING (product_id)
    WHERE transaction_qty > 0 AND total_amount > 0 AND product_category IS NOT NULL GROUP BY ALL),
logs AS (
    SELECT *, ln(amount / units) AS x, ln(units / sum(units) OVER (PARTITION BY week_start)) AS y FROM weekly),
centred AS (
    SELECT product_category, product_id, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM logs WINDOW product AS (PARTITION BY product_id))
SELECT product_category, count(DISTINCT product_id) AS products, count(*) AS observations,
       CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY product_category
"""
