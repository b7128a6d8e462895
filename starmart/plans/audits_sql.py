"""Reference SQL (DuckDB) for the audits, over the raw tables registered as
views under their names."""

from __future__ import annotations

from starmart.plans.sales_model import (
    DIM_CUSTOMER_SQL,
    DIM_LOCATION_SQL,
    DIM_TIME_SQL,
    FACT_SALES_SQL,
    NUMERIC_COLUMNS,
    STAGE_COLUMNS,
    STAGE_SQL,
    TYPED_FACT_SQL,
)
from starmart.sources.tables import INVOICE_LINE_COLUMNS

ORPHAN_SALES_AUDIT_SQL = """
SELECT l.customer_key, CAST(count(*) AS BIGINT) AS line_count,
  coalesce(bool_or(t.k IS NOT NULL), false) AS trimmed_match
FROM invoice_lines l
LEFT JOIN (SELECT DISTINCT trim(customer_key, ' ') AS k FROM accounts) t
  ON trim(l.customer_key, ' ') = t.k
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_key = l.customer_key)
GROUP BY l.customer_key
"""

LOOKUP_MISS_AUDIT_SQL = """
SELECT 'division' AS lookup, division AS key_value, CAST(count(*) AS BIGINT) AS account_rows
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM divisions d WHERE d.division = a.division)
GROUP BY 2
UNION ALL
SELECT 'region', region_code, CAST(count(*) AS BIGINT)
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM sales_regions r WHERE r.region_code = a.region_code)
GROUP BY 2
UNION ALL
SELECT 'address', address_number, CAST(count(*) AS BIGINT)
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM account_addresses d WHERE d.address_number = a.address_number)
GROUP BY 2
"""


def _dup(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, CAST(count(*) AS BIGINT) AS copies, "
        f"CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows FROM {table} t "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    )


DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    _dup(t, k) for t, k in (
        ("accounts", "customer_key"), ("account_addresses", "address_number"),
        ("divisions", "division"), ("sales_regions", "region_code"),
    )
)

_DMY = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"


def _bad_date(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, {_DMY}) "
        f"THEN try_strptime({t}, '%d/%m/%Y') END) IS NULL"
    )


def _bad(c: str, pattern: str) -> str:
    return f"coalesce(NOT regexp_full_match(trim({c}, ' '), '{pattern}'), true)"


_CHECKS = [
    ("customer_key", "trim(customer_key, ' ') IS NULL OR trim(customer_key, ' ') = '' "
                     "OR lower(trim(customer_key, ' ')) = 'null'"),
    ("date_key", _bad_date("date_key")),
    ("invoice_date", _bad_date("invoice_date")),
    ("invoice_number", _bad("invoice_number", "[0-9]+")),
    ("order_number", _bad("order_number", "[0-9]+")),
    ("sales_quantity", _bad("sales_quantity", "-?[0-9]+")),
    ("sales_amount", _bad("sales_amount", "-?[0-9]+([.][0-9]{1,2})?")),
]
_FAILURES = "list_filter([" + ", ".join(
    f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _CHECKS
) + "], lambda x: x IS NOT NULL)"

VALIDATE_INVOICE_LINES_SQL = f"""
SELECT * FROM (SELECT {', '.join(INVOICE_LINE_COLUMNS)}, {_FAILURES} AS failures
               FROM invoice_lines) v
WHERE len(failures) > 0
"""

EXACT_DUPLICATE_INVOICE_LINES_SQL = f"""
SELECT {', '.join(INVOICE_LINE_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

PRICE_CONSISTENCY_CHECK_SQL = f"""
WITH t AS ({TYPED_FACT_SQL})
SELECT order_number, line_number, invoice_number, 'gross' AS "check",
  CAST(list_price * quantity AS DECIMAL(28,2)) AS expected,
  CAST(gross_amount AS DECIMAL(28,2)) AS actual
FROM t WHERE list_price IS NOT NULL AND quantity IS NOT NULL AND gross_amount IS NOT NULL
  AND list_price * quantity <> gross_amount
UNION ALL
SELECT order_number, line_number, invoice_number, 'net',
  CAST(gross_amount - discount AS DECIMAL(28,2)), CAST(net_amount AS DECIMAL(28,2))
FROM t WHERE gross_amount IS NOT NULL AND discount IS NOT NULL AND net_amount IS NOT NULL
  AND gross_amount - discount <> net_amount
"""


def _profile(c: str) -> str:
    if c in NUMERIC_COLUMNS:
        policy, default = "numeric", "'0'"
    elif c in ("invoice_year", "invoice_month", "invoice_day", "quarter"):
        policy, default = "derived", "'Não informado'"
    else:
        policy, default = "text", "'Não informado'"
    return (
        f"SELECT '{c}' AS column_name, '{policy}' AS policy, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
        f"CAST(count(*) FILTER (WHERE {c} = {default}) AS BIGINT) AS defaults, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM stage"
    )


STAGE_COLUMN_PROFILE_SQL = (
    f"WITH stage AS ({STAGE_SQL}) " + " UNION ALL ".join(_profile(c) for c in STAGE_COLUMNS)
)

ROW_FLOW_RECONCILIATION_SQL = f"""
SELECT 'raw_lines' AS metric, CAST(count(*) AS BIGINT) AS value FROM invoice_lines
UNION ALL SELECT 'matched_lines', CAST(count(*) AS BIGINT) FROM invoice_lines l
  WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.customer_key = l.customer_key)
UNION ALL SELECT 'orphan_lines', CAST(count(*) AS BIGINT) FROM invoice_lines l
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_key = l.customer_key)
UNION ALL SELECT 'stage_rows', CAST(count(*) AS BIGINT) FROM ({STAGE_SQL}) x
UNION ALL SELECT 'fact_rows', CAST(count(*) AS BIGINT) FROM ({FACT_SALES_SQL}) x
UNION ALL SELECT 'dim_customer_rows', CAST(count(*) AS BIGINT) FROM ({DIM_CUSTOMER_SQL}) x
UNION ALL SELECT 'dim_location_rows', CAST(count(*) AS BIGINT) FROM ({DIM_LOCATION_SQL}) x
UNION ALL SELECT 'dim_time_rows', CAST(count(*) AS BIGINT) FROM ({DIM_TIME_SQL}) x
"""

_NORMALIZED = ("regexp_replace(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), "
               "'^0+([0-9])', '\\1')")

ORPHAN_KEY_RECOVERY_SQL = f"""
WITH o AS (
  SELECT customer_key, CAST(count(*) AS BIGINT) AS line_count FROM invoice_lines l
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_key = l.customer_key)
  GROUP BY customer_key),
n AS (SELECT {_NORMALIZED.format(c='customer_key')} AS nk,
             count(DISTINCT customer_key) AS matching_accounts
      FROM accounts GROUP BY 1)
SELECT o.customer_key, {_NORMALIZED.format(c='o.customer_key')} AS normalized_key, o.line_count,
  CAST(coalesce(n.matching_accounts, 0) AS BIGINT) AS matching_accounts
FROM o LEFT JOIN n ON {_NORMALIZED.format(c='o.customer_key')} = n.nk
"""
