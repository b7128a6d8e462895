"""Reference SQL (DuckDB) for the analytics jobs, over the raw tables
registered as views under their names.  Tests compare each job with it."""

from __future__ import annotations

from starmart.plans.sales_model import DIM_TIME_SQL, FACT_SALES_SQL, STAGE_SQL, TYPED_FACT_SQL

_T = f"({TYPED_FACT_SQL}) t"
_S = f"({STAGE_SQL}) s"
_F = f"({FACT_SALES_SQL}) f"
_D = "DECIMAL(28,2)"


def _amount(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(,[0-9]{{1,2}})?') "
        f"THEN TRY_CAST(replace({expr}, ',', '.') AS DECIMAL(18,2)) END"
    )


def _dmy(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"
    )


REVENUE_BY_SALES_REP_SQL = f"""
SELECT sales_rep, revenue, line_count,
  CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sales_rep ASC NULLS LAST) AS INTEGER)
    AS position
FROM (SELECT sales_rep, CAST(sum(net_amount) AS {_D}) AS revenue,
             CAST(count(*) AS BIGINT) AS line_count FROM {_T} GROUP BY 1) r
"""

SALES_REP_RANK_WITHIN_REGION_SQL = f"""
SELECT region_code, sales_rep, revenue,
  CAST(rank() OVER (PARTITION BY region_code ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT region_code, sales_rep, CAST(sum(net_amount) AS {_D}) AS revenue
      FROM {_T} GROUP BY 1, 2) r
"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
SELECT year, position, item_number, revenue, lines FROM (
  SELECT year, item_number, revenue, lines,
    CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, item_number ASC)
         AS INTEGER) AS position
  FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, item_number,
               CAST(sum(net_amount) AS {_D}) AS revenue, CAST(count(*) AS BIGINT) AS lines
        FROM {_T}
        WHERE order_date IS NOT NULL AND net_amount IS NOT NULL
          AND item_number IS NOT NULL AND item_number <> '0'
        GROUP BY 1, 2) a) r
WHERE position <= 10
"""

TOP_CUSTOMERS_PER_REGION_SQL = f"""
SELECT region_code, position, customer_key, revenue FROM (
  SELECT region_code, customer_key, revenue,
    CAST(row_number() OVER (PARTITION BY region_code
                            ORDER BY revenue DESC, customer_key ASC NULLS LAST) AS INTEGER)
      AS position
  FROM (SELECT region_code, customer_key, CAST(sum(net_amount) AS {_D}) AS revenue
        FROM {_T} WHERE net_amount IS NOT NULL GROUP BY 1, 2) a) r
WHERE position <= 5
"""

ON_TIME_DELIVERY_RATE_SQL = f"""
SELECT region_code, CAST(year(promised_date) AS INTEGER) AS year,
  CAST(month(promised_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE actual_date <= promised_date) AS BIGINT) AS on_time,
  count(*) FILTER (WHERE actual_date <= promised_date)::DOUBLE / count(*) AS rate
FROM {_T} WHERE promised_date IS NOT NULL AND actual_date IS NOT NULL
GROUP BY 1, 2, 3
"""

DELIVERY_DELAY_QUANTILES_SQL = f"""
WITH d AS (
  SELECT region_code, CAST(date_diff('day', order_date, actual_date) AS INTEGER) AS delay
  FROM {_T} WHERE actual_date IS NOT NULL AND order_date IS NOT NULL),
c AS (
  SELECT region_code, delay,
    count(*) OVER (PARTITION BY region_code ORDER BY delay
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
    count(*) OVER (PARTITION BY region_code) AS n
  FROM d)
SELECT region_code, CAST(n AS BIGINT) AS lines,
  min(delay) FILTER (WHERE le >= 0.5 * n) AS p50,
  min(delay) FILTER (WHERE le >= 0.9 * n) AS p90,
  min(delay) FILTER (WHERE le >= 0.99 * n) AS p99
FROM c GROUP BY region_code, n
"""

DISCOUNT_SHARE_BY_ITEM_CLASS_SQL = f"""
SELECT item_class, lines, gross, discount,
  CASE WHEN gross <> 0 THEN discount::DOUBLE / gross::DOUBLE END AS share
FROM (SELECT item_class, CAST(count(*) AS BIGINT) AS lines,
             CAST(coalesce(sum(gross_amount), 0) AS {_D}) AS gross,
             CAST(coalesce(sum(discount), 0) AS {_D}) AS discount
      FROM {_T} GROUP BY 1) a
"""

MARGIN_BY_ITEM_CLASS_SQL = f"""
SELECT item_class, lines, net_total, cost_total, margin_total,
  CASE WHEN net_total <> 0 THEN margin_total::DOUBLE / net_total::DOUBLE END AS margin_rate
FROM (SELECT item_class, CAST(count(*) AS BIGINT) AS lines,
        CAST(coalesce(sum({_amount('sales_amount')}), 0) AS {_D}) AS net_total,
        CAST(coalesce(sum({_amount('sales_cost_amount')}), 0) AS {_D}) AS cost_total,
        CAST(coalesce(sum({_amount('sales_margin_amount')}), 0) AS {_D}) AS margin_total
      FROM {_S} GROUP BY 1) a
"""

AMOUNT_OUTLIERS_BY_ITEM_CLASS_SQL = f"""
WITH r AS (SELECT order_number, line_number, invoice_number, item_class, net_amount
           FROM {_T} WHERE net_amount IS NOT NULL),
ranked AS (SELECT item_class, net_amount,
             row_number() OVER (PARTITION BY item_class ORDER BY net_amount) AS k,
             count(*) OVER (PARTITION BY item_class) AS n FROM r),
med AS (SELECT item_class, net_amount AS class_median FROM ranked WHERE k = ceil(n / 2.0)),
dev AS (SELECT r.item_class, abs(r.net_amount - m.class_median) AS d
        FROM r JOIN med m ON r.item_class IS NOT DISTINCT FROM m.item_class),
dranked AS (SELECT item_class, d,
              row_number() OVER (PARTITION BY item_class ORDER BY d) AS k,
              count(*) OVER (PARTITION BY item_class) AS n FROM dev),
mad AS (SELECT item_class, d AS class_mad FROM dranked WHERE k = ceil(n / 2.0))
SELECT r.order_number, r.line_number, r.invoice_number, r.item_class, r.net_amount,
  CAST(m.class_median AS DECIMAL(18,2)) AS class_median,
  CAST(a.class_mad AS DECIMAL(18,2)) AS class_mad,
  (r.net_amount - m.class_median)::DOUBLE / a.class_mad::DOUBLE AS robust_z
FROM r JOIN med m ON r.item_class IS NOT DISTINCT FROM m.item_class
JOIN mad a ON r.item_class IS NOT DISTINCT FROM a.item_class
WHERE a.class_mad > 0 AND abs(r.net_amount - m.class_median) > 5 * a.class_mad
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice_number, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(net_amount), 0) AS {_D}) AS net
FROM {_T} GROUP BY 1
"""

MULTI_INVOICE_ORDERS_SQL = f"""
SELECT order_number, CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoice_count,
  list_sort(list(DISTINCT invoice_number) FILTER (WHERE invoice_number IS NOT NULL))
    AS invoice_numbers,
  CAST(count(*) AS BIGINT) AS lines
FROM {_F} WHERE order_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT invoice_number) > 1
"""

INVOICE_DATE_LAG_PROFILE_SQL = f"""
WITH p AS (SELECT {_dmy('date_key')} AS d, {_dmy('invoice_date')} AS i FROM ({DIM_TIME_SQL}) t)
SELECT CAST(date_diff('day', d, i) AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL
         AND date_trunc('month', d) <> date_trunc('month', i)) AS BIGINT) AS month_changes,
  CAST(count(*) FILTER (WHERE d IS NOT NULL AND i IS NOT NULL
         AND year(d) <> year(i)) AS BIGINT) AS year_changes
FROM p GROUP BY 1
"""

SALES_MANAGER_PORTFOLIO_SQL = f"""
SELECT regional_sales_mgr, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(count(DISTINCT region_code) AS BIGINT) AS regions, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum({_amount('sales_amount')}), 0) AS {_D}) AS net
FROM {_S} GROUP BY 1
"""

SALES_REP_CUSTOMER_REACH_SQL = f"""
SELECT sales_rep, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(count(DISTINCT region_code) AS BIGINT) AS regions,
  CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM {_F} GROUP BY 1
"""

CITY_REVENUE_SQL = f"""
SELECT country, state, city, lines, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
       THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY country))::DOUBLE END
    AS country_share
FROM (SELECT country, state, city, CAST(count(*) AS BIGINT) AS lines,
        CAST(coalesce(sum({_amount('sales_amount')}), 0) AS {_D}) AS revenue
      FROM {_S} GROUP BY 1, 2, 3) a
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(sum(net_amount) AS {_D}) AS revenue, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS customers
FROM {_T} GROUP BY 1, 2
"""

REVENUE_ROLLUP_REGION_QUARTER_SQL = f"""
SELECT CAST(CASE grouping_id(region_code, year, quarter) WHEN 0 THEN 0 WHEN 1 THEN 1
                 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  region_code, year, quarter, CAST(sum(net_amount) AS {_D}) AS revenue,
  CAST(count(*) AS BIGINT) AS lines
FROM (SELECT region_code, CAST(year(order_date) AS INTEGER) AS year,
             CAST(quarter(order_date) AS INTEGER) AS quarter, net_amount FROM {_T}) a
GROUP BY ROLLUP (region_code, year, quarter)
"""

REVENUE_CUBE_DIVISION_REGION_YEAR_SQL = f"""
SELECT CAST(grouping_id(division, region_code, invoice_year) AS INTEGER) AS grouping_id,
  division, region_code, invoice_year,
  CAST(sum({_amount('sales_amount')}) AS {_D}) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM {_S} GROUP BY CUBE (division, region_code, invoice_year)
"""

REGION_QUARTER_PIVOT_SQL = f"""
SELECT region_code, CAST(year(order_date) AS INTEGER) AS year,
  CAST(sum(net_amount) FILTER (WHERE quarter(order_date) = 1) AS {_D}) AS q1,
  CAST(sum(net_amount) FILTER (WHERE quarter(order_date) = 2) AS {_D}) AS q2,
  CAST(sum(net_amount) FILTER (WHERE quarter(order_date) = 3) AS {_D}) AS q3,
  CAST(sum(net_amount) FILTER (WHERE quarter(order_date) = 4) AS {_D}) AS q4
FROM {_T} WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

YOY_REVENUE_GROWTH_BY_REGION_SQL = f"""
WITH y AS (SELECT region_code, CAST(year(order_date) AS INTEGER) AS year,
                  CAST(sum(net_amount) AS {_D}) AS revenue
           FROM {_T} WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.region_code, a.year, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END
    AS growth
FROM y a LEFT JOIN y b ON a.region_code IS NOT DISTINCT FROM b.region_code
  AND b.year = a.year - 1
"""

RUNNING_REVENUE_BY_CUSTOMER_SQL = f"""
SELECT customer_key, order_date, day_revenue,
  CAST(sum(day_revenue) OVER (PARTITION BY customer_key ORDER BY order_date) AS {_D})
    AS cumulative_revenue
FROM (SELECT customer_key, order_date,
        CAST(sum(coalesce(net_amount, 0)) AS {_D}) AS day_revenue
      FROM {_T} WHERE order_date IS NOT NULL GROUP BY 1, 2) a
"""

MOVING_AVERAGE_DAILY_REVENUE_SQL = f"""
WITH r AS (SELECT order_date, net_amount FROM {_T} WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM r),
daily AS (SELECT order_date AS day, sum(coalesce(net_amount, 0)) AS revenue FROM r GROUP BY 1)
SELECT d.day, CAST(coalesce(x.revenue, 0) AS {_D}) AS revenue,
  avg(coalesce(x.revenue, 0)::DOUBLE) OVER (ORDER BY d.day
      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM days d LEFT JOIN daily x ON d.day = x.day
"""

CUSTOMER_RFM_SQL = f"""
WITH a AS (SELECT max(order_date) AS as_of FROM {_T})
SELECT customer_key, max(order_date) AS last_order_date,
  CAST(date_diff('day', max(order_date), (SELECT as_of FROM a)) AS INTEGER) AS recency_days,
  CAST(count(DISTINCT order_number) AS BIGINT) AS frequency,
  CAST(sum(net_amount) AS {_D}) AS monetary
FROM {_T} GROUP BY 1
"""

DORMANT_CUSTOMERS_SQL = f"""
WITH r AS (SELECT customer_key, order_date FROM {_T} WHERE order_date IS NOT NULL),
l AS (SELECT customer_key, max(order_date) AS last_order_date FROM r GROUP BY 1)
SELECT customer_key, last_order_date,
  CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM r)) AS INTEGER)
    AS days_since
FROM l WHERE date_diff('day', last_order_date, (SELECT max(order_date) FROM r)) > 180
"""

_ACTIVE = (
    f"(SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month "
    f"FROM {_T} WHERE order_date IS NOT NULL AND customer_key IS NOT NULL)"
)

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH a AS {_ACTIVE},
f AS (SELECT customer_key, min(month) AS first_month FROM a GROUP BY 1)
SELECT CAST(year(a.month) AS INTEGER) AS year, CAST(month(a.month) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS active,
  CAST(count(*) FILTER (WHERE a.month = f.first_month) AS BIGINT) AS new,
  CAST(count(*) - count(*) FILTER (WHERE a.month = f.first_month) AS BIGINT) AS returning
FROM a JOIN f USING (customer_key) GROUP BY a.month
"""

COHORT_RETENTION_SQL = f"""
WITH a AS {_ACTIVE},
f AS (SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT s.cohort_month, s.cohort_size,
        CAST(unnest(generate_series(0, date_diff('month', s.cohort_month,
                                                  (SELECT max(month) FROM a)))) AS INTEGER)
          AS month_offset
      FROM s),
c AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER)
               AS month_offset, count(*) AS active
      FROM a JOIN f USING (customer_key) GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(c.active, 0) AS BIGINT) AS active,
  coalesce(c.active, 0)::DOUBLE / g.cohort_size AS retention
FROM g LEFT JOIN c ON g.cohort_month = c.cohort_month AND g.month_offset = c.month_offset
"""
