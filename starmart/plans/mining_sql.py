"""Reference SQL (DuckDB) for the baskets the itemset miners read."""

from __future__ import annotations

from starmart.plans.sales_model import FACT_SALES_SQL

BASKETS_SQL = f"""
SELECT invoice_number, list(DISTINCT item_number) AS items
FROM ({FACT_SALES_SQL}) f
WHERE invoice_number IS NOT NULL AND item_number IS NOT NULL AND item_number <> '0'
GROUP BY invoice_number
"""
