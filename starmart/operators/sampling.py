"""Reproducible Bernoulli sampling.

``F.rand(seed)`` depends on which partition and position a row lands in, so
the same seed can keep different rows after a repartition or a retried task.
Here each row's draw is a hash of its contents and the seed, so the same seed
and input keep the same rows under any partitioning.  Rows that are
identical get the same draw; callers sample distinct rows (as the fact is).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def uniform_draw(columns: Sequence[str], seed: int) -> Column:
    """A value in [0, 1) per row, from a 64-bit hash of the row and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, independently per row."""
    cols = list(columns) if columns else df.columns
    return df.where(uniform_draw(cols, seed) < F.lit(fraction))


def stratified_sample(df: DataFrame, strata: str, fractions: dict | float, seed: int) -> DataFrame:
    """Keep rows with a per-stratum probability (one fraction for all, or a map;
    strata missing from the map are not sampled)."""
    if isinstance(fractions, (int, float)):
        return bernoulli_sample(df, float(fractions), seed)
    mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
    p = F.coalesce(mapping[F.col(strata)], F.lit(0.0))
    return df.where(uniform_draw(df.columns, seed) < p)
