"""Rows that occur more than once, told apart from single ones by a hash.

Grouping wide rows keeps them all in memory and sends them all over the network, though
in most tables few rows repeat.  Here only a number per row is grouped; the few rows that
share theirs are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import has_at_most

MAX_REPEATED_HASHES = 4_000_000  # as many are sent to every task


def single_and_others(df: DataFrame, max_hashes: int = MAX_REPEATED_HASHES) -> tuple[DataFrame, DataFrame]:
    """Rows that surely occur once, and all others.

    Equal rows are always among the others, together with single rows that share a hash.
    If more than ``max_hashes`` hashes repeat, all rows are.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*[df[f"`{c}`"] for c in df.columns]))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash")
    if not has_at_most(repeated, max_hashes):
        return df.limit(0), df
    repeated = F.broadcast(repeated)
    return tuple(hashed.join(repeated, "__hash", how).drop("__hash") for how in ("left_anti", "left_semi"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows of a table in which few rows repeat; NULL equals NULL."""
    single, others = single_and_others(df)
    return single.unionByName(others.distinct())
