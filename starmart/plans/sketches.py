"""Approximate answers from small mergeable summaries, and a stratified sample.

* Distinct counts use Apache DataSketches HLL (``hll_sketch_agg``): each
  partition builds a compact binary sketch (2^lg_k four-bit registers) and
  sketches merge, so the shuffle carries sketches, not values.  At lg_k = 16
  the relative standard error is about 0.4 %; at 14 about 0.8 %.  (Spark's
  ``approx_count_distinct`` keeps each register as a separate buffer field
  and gets slow at these precisions.)
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries,
  rank error about 1/accuracy).
* Heavy hitters count lines per item with map-side partial aggregation (one
  pass over the fact; each partition sends one count per item it saw) and
  keep items at or above the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import checkpoint_root
from starmart.operators.sampling import stratified_sample
from starmart.plans.sales_model import fact_of, stage_of, typed_fact, typed_fact_of


def approx_distinct_invoices(fact: DataFrame, lg_k: int = 16) -> DataFrame:
    """HLL estimate of distinct invoice numbers, NULL counting as one value."""
    return fact.agg(
        (
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("invoice_number", lg_k)),
                       F.lit(0))
            + F.coalesce(F.max(F.col("invoice_number").isNull().cast("int")), F.lit(0))
        ).cast("double").alias("invoice_count_estimate")
    )


def monthly_customer_sketches(typed: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of customer keys per order year and month;
    sketches of several months combine with ``hll_union_agg``."""
    rows = typed.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return rows.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.hll_sketch_agg("customer_key", lg_k).alias("sketch"))


def approx_monthly_distinct_customers(typed: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL estimates of distinct customers per order year and month."""
    return monthly_customer_sketches(typed, lg_k).select(
        "year", "month", F.hll_sketch_estimate("sketch").cast("double").alias("customers_estimate")
    )


def approx_sales_amount_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of net line amounts, one row
    per quantile, with rank error about 1 / ``accuracy``."""
    qs = [0.5, 0.9, 0.99]
    values = typed.where(F.col("net_amount").isNotNull()).agg(
        F.percentile_approx(F.col("net_amount").cast("double"), qs, accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value")
    )


def heavy_hitter_items(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of the counted lines (item not NULL or '0')."""
    rows = fact.where(F.col("item_number").isNotNull() & (F.col("item_number") != "0"))
    counts = rows.groupBy("item_number").agg(F.count(F.lit(1)).alias("est_lines"))
    checkpoint_root(fact.sparkSession)
    counts = counts.checkpoint()  # one row per item, read for the total and for the result
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(min_share * total))


def stratified_fact_sample(fact: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each fact row kept with probability ``fraction``, the same in every region."""
    return stratified_sample(fact, "region_code", fraction, seed)


def run_approx_distinct_invoices(spark: SparkSession, folder: str) -> DataFrame:
    # Repeated rows do not change a distinct count, so the stage serves as it is.
    return approx_distinct_invoices(stage_of(spark, folder))


def run_approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_distinct_customers(typed_fact(stage_of(spark, folder)))


def run_approx_sales_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_sales_amount_quantiles(typed_fact_of(spark, folder))


def run_approx_heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_items(fact_of(spark, folder))


def run_stratified_fact_sample(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_fact_sample(fact_of(spark, folder))
