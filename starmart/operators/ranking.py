"""Positions and per-group top-k without funnelling data into one task.

``global_position`` numbers every row of a total order.  A window without a
partition would move the whole input into one task; instead the input is
range-partitioned by a distributed sort, each row learns its index within
its partition, and a tiny table of per-partition counts (one row per
partition, broadcast) turns that into a global offset.  The sorted data is
checkpointed first so the partition layout the offsets describe is the one
the rows keep.

``top_k_per_group`` keeps the first k rows per group.  A group may hold a
large share of all rows, so each group is first cut to its top k inside
hash sub-groups (salts) and only those candidates are ranked per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.context import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total ``order``.

    ``order`` must be a total order (break ties explicitly) for positions to
    be reproducible.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first")
    )
    # One row per partition: a bounded table, ranked in a single small task.
    offsets = per_part.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__first", "__offset")
    positioned = tagged.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + F.col("__row") - F.col("__first") + 1).cast("int")
    )
    return positioned.drop("__part", "__row", "__first", "__offset")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "position",
    salts: int = 16,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows with positions 1..k within each ``group`` under the total ``order``.

    Each group is split into ``salts`` hash sub-groups (by ``salt_by``
    columns, default all columns); every sub-group keeps its own top k, and
    the at most ``k * salts`` survivors per group are ranked again.  The
    result is exact because a group's top k is contained in the union of its
    sub-groups' top k.
    """
    cols = list(salt_by) if salt_by else df.columns
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)))
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__local", F.row_number().over(local)).where(
        F.col("__local") <= k
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(name, F.row_number().over(final))
        .where(F.col(name) <= k)
        .drop("__salt", "__local")
    )
