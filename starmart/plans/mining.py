"""Frequent itemsets and item pairs over invoice baskets.

A basket is the set of distinct item numbers on the fact rows of one
non-NULL invoice (item NULL or '0' ignored; empty baskets dropped).  Itemsets
are mined with Spark ML's FP-growth, which grows conditional pattern trees
per item across the cluster instead of enumerating every pair inside a
basket.  Pairs are the frequent itemsets of size two, with the single-item
supports from the same run giving the confidences.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import checkpoint_root
from starmart.plans.sales_model import fact_of


def basket_items(fact: DataFrame) -> DataFrame:
    """Each item of each non-NULL invoice once."""
    return fact.where(
        F.col("invoice_number").isNotNull()
        & F.col("item_number").isNotNull()
        & (F.col("item_number") != "0")
    ).select("invoice_number", "item_number").distinct()


def min_count_for(n_baskets: int, share: float = 0.001, floor: int = 3) -> int:
    """Support threshold: ``floor`` baskets or ``share`` of all baskets, whichever is more."""
    return max(floor, math.ceil(share * n_baskets))


def frequent_itemsets_of(basket_rows: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """All itemsets in at least ``min_count`` baskets: items (sorted), size, support."""
    spark = basket_rows.sparkSession
    if n_baskets < min_count:
        return spark.createDataFrame([], "items array<string>, size int, support bigint")
    # FP-growth keeps itemsets with freq >= ceil(minSupport * n); half a basket
    # below the threshold makes that ceiling exactly min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets).fit(basket_rows)
    found = model.freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    ).where(F.col("support") >= min_count)


def frequent_itemsets(fact: DataFrame, share: float = 0.001, floor: int = 3) -> DataFrame:
    """All itemsets of the invoice baskets that reach the support threshold.

    An item below the threshold is in no such set, so it is left out before the
    baskets are gathered.
    """
    checkpoint_root(fact.sparkSession)
    items = basket_items(fact).checkpoint()
    n = items.select("invoice_number").distinct().count()
    min_count = min_count_for(n, share, floor)
    frequent = items.groupBy("item_number").count().where(F.col("count") >= min_count)
    baskets = (
        items.join(frequent, "item_number", "left_semi")
        .groupBy("invoice_number").agg(F.collect_set("item_number").alias("items"))
        .checkpoint()
    )
    return frequent_itemsets_of(baskets, min_count, baskets.count())


def market_basket_pairs(fact: DataFrame, share: float = 0.001, floor: int = 3) -> DataFrame:
    """Item pairs a < b found together in enough baskets, with confidences."""
    sets = frequent_itemsets(fact, share, floor).where(F.col("size") <= 2).checkpoint()
    singles = sets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("item"), F.col("support").alias("baskets")
    )
    pairs = sets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "support"
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("baskets").alias("__a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("baskets").alias("__b"))
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "support",
        (F.col("support") / F.col("__a")).alias("confidence_ab"),
        (F.col("support") / F.col("__b")).alias("confidence_ba"),
    )


def run_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_itemsets(fact_of(spark, folder))


def run_market_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return market_basket_pairs(fact_of(spark, folder))
