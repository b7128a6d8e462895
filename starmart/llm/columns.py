"""Columns that an operator carries along, kept apart from its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, *used: str) -> tuple[list[Column], list[Column]]:
    """All columns but those ``used``, under neutral names; and the same with their own names."""
    names = [c for c in rows.columns if c not in used]
    away = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(names)]
    return away, [F.col(f"_{i}").alias(c) for i, c in enumerate(names)]
