"""Reference SQL (DuckDB) for jobs over landed deliveries, over the raw tables
registered as views under their names.  Shared by the batch, incremental and
streaming jobs, whose final results must agree with it."""

from __future__ import annotations

from starmart.plans.sales_model import FACT_COLUMNS, STAGE_COLUMNS, stage_sql
from starmart.sources.tables import ACCOUNTS, ACCOUNT_ADDRESSES, INVOICE_LINES, SourceSpec

FIRST_DROPS_SQL = """
SELECT drop_id FROM (SELECT drop_id, any_value(file_name) AS file_name,
                            any_value(landed_at) AS landed_at
                     FROM landed_lines GROUP BY drop_id) d
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, drop_id) = 1
"""


def parsed_sql(spec: SourceSpec, first_only: bool = True, exact: bool = False) -> str:
    """Data lines of ``spec``'s dataset cut into its columns."""
    fields = ", ".join(
        f"nullif(string_split(c, '{spec.sep}')[{i + 1}], '\\N') AS {col}"
        for i, col in enumerate(spec.columns)
    )
    where = f"dataset = '{spec.name}' AND line_no <> 1"
    if first_only:
        where += f" AND drop_id IN ({FIRST_DROPS_SQL})"
    cond = "c <> ''"
    if exact:
        cond += f" AND len(string_split(c, '{spec.sep}')) = {len(spec.columns)}"
    return f"""
SELECT drop_id, line_no, landed_at, file_name, {fields}
FROM (SELECT *, regexp_replace(line, '\\r$', '') AS c FROM landed_lines WHERE {where}) x
WHERE {cond}
"""


SCAN_DELIMITED_LINES_SQL = " UNION ALL ".join(
    f"SELECT drop_id, line_no, '{spec.name}' AS dataset, [{', '.join(spec.columns)}] AS fields "
    f"FROM ({parsed_sql(spec, first_only=False)}) p"
    for spec in (INVOICE_LINES, ACCOUNTS, ACCOUNT_ADDRESSES)
)

INCREMENTAL_STAGE_LOAD_SQL = (
    f"WITH first_lines AS ({parsed_sql(INVOICE_LINES)}) "
    f"SELECT {', '.join(STAGE_COLUMNS)}, drop_id FROM "
    f"({stage_sql('first_lines', ('drop_id',))}) s"
)

_LINE_COLS = ", ".join(INVOICE_LINES.columns)
MERGE_FACT_INCREMENT_SQL = f"""
WITH all_lines AS (
  SELECT {_LINE_COLS} FROM invoice_lines
  UNION ALL SELECT {_LINE_COLS} FROM ({parsed_sql(INVOICE_LINES)}) p)
SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM ({stage_sql('all_lines')}) s
"""


def upsert_sql(base: str, spec: SourceSpec, key: str) -> str:
    cols = ", ".join(spec.columns)
    return f"""
WITH lines AS ({parsed_sql(spec, exact=True)}),
latest AS (SELECT * FROM lines WHERE {key} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {key}
                                      ORDER BY landed_at DESC, drop_id DESC, line_no DESC) = 1)
SELECT {cols} FROM {base} b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.{key} = b.{key})
UNION ALL SELECT {cols} FROM latest
UNION ALL SELECT {cols} FROM lines WHERE {key} IS NULL
"""


UPSERT_ACCOUNT_MASTER_SQL = upsert_sql("accounts", ACCOUNTS, "customer_key")
UPSERT_ADDRESS_MASTER_SQL = upsert_sql("account_addresses", ACCOUNT_ADDRESSES, "address_number")

# The stage of all sales under the newest accounts and addresses.
REFRESH_STAR_SCHEMA_SQL = f"""
WITH newest_accounts AS ({UPSERT_ACCOUNT_MASTER_SQL}),
newest_addresses AS ({UPSERT_ADDRESS_MASTER_SQL}),
all_lines AS (
  SELECT {_LINE_COLS} FROM invoice_lines
  UNION ALL SELECT {_LINE_COLS} FROM ({parsed_sql(INVOICE_LINES)}) p)
{stage_sql('all_lines', accounts='newest_accounts', addresses='newest_addresses')}
"""
