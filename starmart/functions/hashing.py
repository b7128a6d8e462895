"""Deterministic content keys for rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\u001f"  # unit separator between fields
NULL_MARK = "\u0000"  # stands for a NULL field


def content_key(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the fields joined by U+001F, NULL as U+0000."""
    parts = [F.coalesce(F.col(c), F.lit(NULL_MARK)) for c in columns]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)
