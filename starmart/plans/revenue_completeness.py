"""How each order month's revenue grew as deliveries landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleaning import clean_value
from starmart.functions.dates import parse_dmy
from starmart.functions.parsing import parse_comma_amount
from starmart.plans.increments import first_deliveries_of
from starmart.plans.landed_sql import parsed_sql
from starmart.plans.sales_model import STAGE_POLICIES, _sql_amount, _sql_clean, _sql_dmy
from starmart.sources.landed import lines_of, parse_dataset, read_landed
from starmart.sources.tables import INVOICE_LINES


def revenue_completeness(landed: DataFrame) -> DataFrame:
    """Lines and revenue that each order month had 0, 1, 2 ... weeks after its last day.

    Only first deliveries count.  Lines are summed per month and landing day before the
    weeks are compared with them.
    """
    lines = parse_dataset(lines_of(landed, first_deliveries_of(landed, "invoice_lines")), INVOICE_LINES)
    day = parse_dmy(clean_value("date_key", STAGE_POLICIES["date_key"]))
    amount = parse_comma_amount(clean_value("sales_amount", STAGE_POLICIES["sales_amount"]))
    daily = lines.groupBy(
        F.trunc(day, "month").alias("order_month"), F.to_date("landed_at").alias("landed_on"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(amount, F.lit(0))).alias("amount"))
    latest = daily.agg(F.max("landed_on")).scalar()
    months = daily.where("order_month IS NOT NULL").groupBy("order_month").agg(F.sum("amount").alias("total"))
    week = F.floor(F.date_diff("latest", F.last_day("order_month")) / 7).cast("int")
    weeks = (
        months.withColumn("latest", latest)
        .where(F.last_day("order_month") <= F.col("latest"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), week)))
        .withColumn("as_of", F.date_add(F.last_day("order_month"), F.col("week") * 7))
    )
    arrived = F.col("landed_on") <= F.col("as_of")
    revenue = F.coalesce(F.sum(F.when(arrived, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    return (
        weeks.join(daily, "order_month").groupBy("order_month", "week", "as_of", "total")
        .agg(F.coalesce(F.sum(F.when(arrived, F.col("n"))), F.lit(0)).alias("lines"), revenue.alias("revenue"))
        .select("order_month", "week", "as_of", "lines", "revenue",
                F.when(F.col("total") != 0, F.col("revenue").cast("double") / F.col("total").cast("double")).alias("share"))
    )


def run_revenue_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_completeness(read_landed(spark, folder))


REVENUE_COMPLETENESS_SQL = f"""
WITH lines AS (
    SELECT CAST(landed_at AS DATE) AS landed_on, {_sql_dmy('d')} AS day, coalesce({_sql_amount('a')}, 0) AS amount
    FROM (SELECT landed_at, {_sql_clean('date_key', STAGE_POLICIES['date_key'])} AS d,
                 {_sql_clean('sales_amount', STAGE_POLICIES['sales_amount'])} AS a
          FROM ({parsed_sql(INVOICE_LINES)}) p)
),
weeks AS (
    SELECT order_month, week, CAST(last_day(order_month) + 7 * week AS DATE) AS as_of
    FROM (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS order_month FROM lines WHERE day IS NOT NULL),
         (SELECT CAST(unnest(range(2000)) AS INTEGER) AS week)
)
SELECT order_month, week, as_of, count(*) FILTER (WHERE landed_on <= as_of) AS lines,
    CAST(coalesce(sum(amount) FILTER (WHERE landed_on <= as_of), 0) AS DECIMAL(28,2)) AS revenue,
    CASE WHEN sum(amount) <> 0 THEN CAST(coalesce(sum(amount) FILTER (WHERE landed_on <= as_of), 0) AS DOUBLE)
         / CAST(sum(amount) AS DOUBLE) END AS share
FROM weeks JOIN lines ON date_trunc('month', day) = order_month
WHERE as_of <= (SELECT max(landed_on) FROM lines)
GROUP BY order_month, week, as_of
"""
