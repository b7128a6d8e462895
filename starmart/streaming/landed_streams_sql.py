"""Reference SQL (DuckDB) for the final results of the streaming jobs, over
the raw tables registered as views under their names."""

from __future__ import annotations

from starmart.plans.landed_sql import INCREMENTAL_STAGE_LOAD_SQL, parsed_sql
from starmart.sources.tables import INVOICE_LINES

STREAM_STAGE_FROM_DROPS_SQL = INCREMENTAL_STAGE_LOAD_SQL

_DATA_LINES = """
(SELECT *, regexp_replace(line, '\\r$', '') AS content FROM landed_lines
 WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> '')
"""

STREAM_DAILY_LANDING_VOLUME_SQL = f"""
WITH d AS (SELECT drop_id, any_value(dataset) AS dataset, any_value(file_name) AS file_name,
                  any_value(landed_at) AS landed_at FROM landed_lines GROUP BY drop_id),
f AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at, drop_id) > 1
                  AS is_redelivery FROM d),
v AS (SELECT drop_id, count(*) AS data_lines, sum(length(content)) AS chars
      FROM {_DATA_LINES} x GROUP BY drop_id)
SELECT dataset, CAST(landed_at AS DATE) AS landing_day,
  CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(*) FILTER (WHERE is_redelivery) AS BIGINT) AS redeliveries,
  CAST(coalesce(sum(data_lines), 0) AS BIGINT) AS data_lines,
  CAST(coalesce(sum(chars), 0) AS BIGINT) AS chars
FROM f LEFT JOIN v USING (drop_id) GROUP BY 1, 2
"""

STREAM_LATE_LINE_MONITOR_SQL = f"""
SELECT drop_id, line_no, file_name, date_key, landed_at, lateness_days FROM (
  SELECT *, CAST(date_diff('day',
      CASE WHEN regexp_full_match(trim(date_key, ' '), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           THEN try_strptime(trim(date_key, ' '), '%d/%m/%Y')::DATE END,
      CAST(landed_at AS DATE)) AS INTEGER) AS lateness_days
  FROM ({parsed_sql(INVOICE_LINES, first_only=False)}) p) x
WHERE lateness_days > 30
"""

STREAM_DEDUPE_LINES_SQL = f"""
SELECT dataset, content,
  arg_min(drop_id, (landed_at, drop_id, line_no)) AS drop_id,
  arg_min(line_no, (landed_at, drop_id, line_no)) AS line_no,
  min(landed_at) AS landed_at,
  CAST(count(*) AS BIGINT) AS occurrences
FROM {_DATA_LINES} x GROUP BY dataset, content
"""

STREAM_SALES_REP_COUNTS_SQL = f"""
SELECT trim(sales_rep, ' ') AS sales_rep, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(sales_amount, ' '),
                                               '-?[0-9]+([.][0-9]{{1,2}})?')
                    THEN CAST(trim(sales_amount, ' ') AS DECIMAL(18,2)) END), 0)
       AS DECIMAL(28,2)) AS net
FROM ({parsed_sql(INVOICE_LINES)}) p GROUP BY 1
"""
