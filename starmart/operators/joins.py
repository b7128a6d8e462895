"""Joins of the sales model: size-checked lookups and a skew-safe equi-join.

Keys are compared as raw strings: NULL matches nothing and ``''`` matches
``''``.  A lookup keeps the lookup side's copy of the key by default, so a
miss makes the key itself NULL; ``keep_key='left'`` keeps the probe side's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it is checked to be at most this large.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_BROADCAST_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan), no job run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most
    ``max_rows + 1`` rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, check: bool = True) -> DataFrame:
    """Mark ``df`` for broadcast only when it is checked to be small;
    otherwise the planner keeps its own choice (sort-merge beyond its
    threshold)."""
    if check and estimated_bytes(df) <= DEFAULT_BROADCAST_BYTES:
        return F.broadcast(df)
    return df


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    keep_key: str = "right",
    broadcast: bool = True,
) -> DataFrame:
    """Left-join ``table`` on the single string column ``key``.

    Every row of ``df`` survives; a key repeated in ``table`` multiplies rows.
    With ``keep_key='right'`` the result's ``key`` is the lookup's copy (NULL
    on a miss); with ``'left'`` it is ``df``'s.
    """
    if keep_key not in ("left", "right"):
        raise ValueError(f"keep_key must be 'left' or 'right', not {keep_key!r}")
    probe_key = f"__probe_{key}"
    left = df.withColumnRenamed(key, probe_key)
    right = maybe_broadcast(table, broadcast)
    joined = left.join(right, left[probe_key] == right[key], "left")
    if keep_key == "right":
        return joined.drop(probe_key)
    return joined.drop(right[key]).withColumnRenamed(probe_key, key)


@dataclass(frozen=True)
class HotKeys:
    """Keys found to hold a large share of a join's probe side, with salt counts."""

    frame: DataFrame  # columns: __key string, __salts int
    count: int


def find_hot_keys(
    df: DataFrame,
    key: str,
    sample_fraction: float = 0.02,
    min_share: float = 0.005,
    target_partitions: int | None = None,
    seed: int = 7,
) -> HotKeys:
    """Detect keys whose share of ``df`` is at least ``min_share``, from a sample.

    Each hot key gets ``ceil(share * target_partitions)`` salts (at least 2),
    so its rows spread over as many tasks as its share of the data deserves.
    At most ``1 / min_share`` keys can qualify, so the collected list is
    bounded and safe to broadcast.  Detection only steers the plan: a key
    missed here is still joined correctly, just without salting.
    """
    spark = df.sparkSession
    if target_partitions is None:
        target_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(key).where(F.col(key).isNotNull()).sample(
        fraction=sample_fraction, seed=seed
    )
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    sampled = counts.agg(F.sum("__n")).first()[0] or 0
    threshold = max(1, math.ceil(min_share * sampled))
    rows = (
        counts.where(F.col("__n") >= threshold)
        .orderBy(F.desc("__n"))
        .limit(int(1 / min_share) + 1)
        .collect()
    )
    data = [
        (r[key], max(2, math.ceil(r["__n"] / sampled * target_partitions))) for r in rows
    ]
    frame = spark.createDataFrame(data, "__key string, __salts int")
    return HotKeys(frame=frame, count=len(data))


def salted_join(
    probe: DataFrame,
    build: DataFrame,
    key: str,
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``probe`` to ``build`` on ``key`` with hot keys split into salts.

    Rows of a hot key on the probe side get a salt from a hash of the whole
    row (deterministic, so a retried task routes every row the same way);
    the build side's rows for that key are copied once per salt.  Cold keys
    use salt 0 on both sides.  The result equals the plain join for ``inner``
    and ``left`` joins; only the probe side may be large and skewed.  The
    build side keeps its own copy of ``key`` under ``__build_<key>`` until the
    join is done, then it is dropped.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left' joins")
    if hot.count == 0:
        build_key = f"__build_{key}"
        b = build.withColumnRenamed(key, build_key)
        return probe.join(b, probe[key] == b[build_key], how).drop(build_key)
    salts = F.broadcast(hot.frame)
    row_hash = F.xxhash64(*[F.col(c) for c in probe.columns])
    probe_salted = (
        probe.join(salts, probe[key] == salts["__key"], "left")
        .withColumn(
            "__probe_salt",
            F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(
                F.pmod(row_hash, F.col("__salts")).cast("int")
            ),
        )
        .drop("__key", "__salts")
    )
    build_key = f"__build_{key}"
    build_salted = (
        build.join(salts, build[key] == salts["__key"], "left")
        .withColumn(
            "__build_salt",
            F.explode(
                F.when(F.col("__salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("__salts") - 1)
                )
            ),
        )
        .drop("__key", "__salts")
        .withColumnRenamed(key, build_key)
    )
    cond = (F.col(key) == F.col(build_key)) & (F.col("__probe_salt") == F.col("__build_salt"))
    return probe_salted.join(build_salted, cond, how).drop(
        "__probe_salt", "__build_salt", build_key
    )


@dataclass(frozen=True)
class JoinSpec:
    """One lookup of a denormalization: the table, its key and which copy of
    the key survives ('right' keeps the lookup's, NULL on a miss)."""

    table: DataFrame
    key: str
    keep_key: str = "right"
    broadcast: bool = True


def denormalize(base: DataFrame, specs: list[JoinSpec]) -> DataFrame:
    """Left-join each lookup of ``specs`` to ``base`` in turn."""
    out = base
    for spec in specs:
        out = lookup(out, spec.table, spec.key, keep_key=spec.keep_key, broadcast=spec.broadcast)
    return out
