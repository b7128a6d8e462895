"""Revenue credited to the manager at order time against today's manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleaning import clean_value
from starmart.functions.dates import parse_dmy
from starmart.functions.parsing import parse_comma_amount
from starmart.plans.increments import run_customer_history_scd2
from starmart.plans.sales_model import STAGE_POLICIES
from starmart.sources.tables import read_table


def manager_handover_impact(invoice_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines and net revenue per pair of manager at order time and manager now.

    ``versions`` is the account history.  A line counts with the versions of its raw
    customer key that were valid at the end of its order date, and with the current ones;
    if several managers result, it counts once per distinct pair.  Lines of unknown
    customers or without a readable order date are left out.  Lines are summed per
    customer and day first, so that a large customer is a few rows in the join.
    """
    def cleaned(name):
        return clean_value(name, STAGE_POLICIES[name])

    daily = (
        invoice_lines.select("customer_key", parse_dmy(cleaned("date_key")).alias("day"),
                             parse_comma_amount(cleaned("sales_amount")).alias("amount"))
        .where("day IS NOT NULL").groupBy("customer_key", "day")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("net"))
    )
    # A struct is never NULL, so that a missing manager counts as a value.
    manager = F.struct(cleaned("regional_sales_mgr").alias("manager"))
    begun = F.col("valid_from").isNull() | (F.to_date("valid_from") <= F.col("day"))
    lasting = F.col("valid_to").isNull() | (F.to_date("valid_to") > F.col("day"))

    def each(managers):
        names = F.transform(managers, lambda m: m["manager"])
        return F.explode_outer(F.when(F.size(managers) > 0, names))

    return (
        daily.join(versions.withColumn("manager", manager), "customer_key").groupBy("customer_key", "day")
        .agg(F.first("lines").alias("lines"), F.first("net").alias("net"),
             F.collect_set(F.when(begun & lasting, F.col("manager"))).alias("then"),
             F.collect_set(F.when(F.col("is_current"), F.col("manager"))).alias("now"))
        .select("lines", "net", "now", each("then").alias("manager_then"))
        .select("lines", "net", "manager_then", each("now").alias("manager_now"))
        .groupBy("manager_then", "manager_now")
        .agg(F.sum("lines").alias("lines"),
             F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(28,2)").alias("net"))
    )


def run_manager_handover_impact(spark: SparkSession, folder: str) -> DataFrame:
    return manager_handover_impact(read_table(spark, folder, "invoice_lines"),
                                   run_customer_history_scd2(spark, folder))
