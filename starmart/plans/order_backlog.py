"""Ordered lines still waiting for delivery, per region and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.sales_model import TYPED_FACT_SQL, typed_fact_of


def open_order_backlog(typed: DataFrame) -> DataFrame:
    """Open, overdue and oldest lines for every day on which a region has open ones.

    A line is open from its order date to the day before its delivery.  Lines with the same
    dates are summed first, so that the days they are spread over grow with the calendar and
    not with the number of lines.
    """
    dates = ("region_code", "order_date", "promised_date", "actual_date")
    spans = typed.where("order_date < actual_date").groupBy(*dates).agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("amount"))
    days = F.sequence("order_date", F.date_sub("actual_date", 1))
    return spans.withColumn("day", F.explode(days)).groupBy("region_code", "day").agg(
        F.sum("n").alias("open_lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("open_amount"),
        F.sum(F.when(F.col("promised_date") < F.col("day"), F.col("n")).otherwise(0)).alias("overdue_lines"),
        F.min("order_date").alias("oldest_order"))


def run_open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return open_order_backlog(typed_fact_of(spark, folder))


OPEN_ORDER_BACKLOG_SQL = f"""
SELECT region_code, day, count(*) AS open_lines,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS open_amount,
    count(*) FILTER (WHERE promised_date < day) AS overdue_lines, min(order_date) AS oldest_order
FROM (SELECT *, CAST(unnest(generate_series(order_date, actual_date - 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM ({TYPED_FACT_SQL}) WHERE order_date < actual_date)
GROUP BY region_code, day
"""
