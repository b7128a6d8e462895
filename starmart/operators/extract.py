"""Distinct projections: the star schema's fact and dimensions.

``select(...).distinct()`` plans as a partial aggregation on each partition
followed by a final one after the shuffle, so repeated rows (all lines of one
customer, say) collapse before they cross the network.  NULL equals NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def extract(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``df`` projected to ``columns``, in that order."""
    return df.select(*columns).distinct()
