"""Exact reference SQL (DuckDB) behind the approximate jobs; tests check the
estimates against these within the stated error bounds."""

from __future__ import annotations

from starmart.plans.sales_model import FACT_SALES_SQL, TYPED_FACT_SQL

EXACT_DISTINCT_INVOICES_SQL = (
    f"SELECT count(*) FROM (SELECT DISTINCT invoice_number FROM ({FACT_SALES_SQL}) f) d"
)
EXACT_MONTHLY_DISTINCT_CUSTOMERS_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER),
  count(DISTINCT customer_key)
FROM ({TYPED_FACT_SQL}) t WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2
"""
NET_AMOUNTS_SQL = (
    f"SELECT CAST(net_amount AS DOUBLE) FROM ({TYPED_FACT_SQL}) t WHERE net_amount IS NOT NULL"
)
ITEM_LINE_COUNTS_SQL = f"""
SELECT item_number, count(*) FROM ({FACT_SALES_SQL}) f
WHERE item_number IS NOT NULL AND item_number <> '0' GROUP BY 1
"""
FACT_REGION_SIZES_SQL = f"SELECT region_code, count(*) FROM ({FACT_SALES_SQL}) f GROUP BY 1"
