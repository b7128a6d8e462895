"""Cleaning policies for raw string columns.

Two policies, both returning strings:

* ``text``: strip leading and trailing spaces (U+0020 only), then replace
  ``''`` or exactly ``'null'`` with ``'Não informado'`` ("not provided").
* ``numeric``: strip the same way, replace ``''`` or ``'null'`` with ``'0'``,
  then turn every ``.`` into ``,`` (the published decimal comma).

SQL NULL is left alone by both: the tests are equalities, which NULL never
satisfies, and a filled NULL would, for instance, move an unmatched customer
into the real region ``'0'``.  ``'NULL'`` is also kept: matching is
case-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_PROVIDED = "Não informado"
MISSING_TOKENS = ("", "null")


class Policy(str, Enum):
    TEXT = "text"
    NUMERIC = "numeric"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020; tabs, CR and no-break spaces stay."""
    return F.trim(as_column(col))


def fill_missing(
    col: Column | str,
    default: str,
    tokens: Iterable[str] = MISSING_TOKENS,
    fill_nulls: bool = False,
) -> Column:
    """Replace values equal to one of ``tokens`` with ``default``.

    NULL stays NULL unless ``fill_nulls`` is set.
    """
    c = as_column(col)
    tokens = tuple(tokens)
    hit = c == tokens[0]
    for t in tokens[1:]:
        hit = hit | (c == t)
    filled = F.when(hit, F.lit(default))
    if fill_nulls:
        filled = filled.when(c.isNull(), F.lit(default))
    return filled.otherwise(c)


def decimal_comma(col: Column | str) -> Column:
    """Turn every ``.`` into ``,`` without validating the number."""
    return F.replace(as_column(col), F.lit("."), F.lit(","))


def clean_value(col: Column | str, policy: Policy | str) -> Column:
    """Apply one policy to one column: trim, fill, then (numeric) decimal comma."""
    trimmed = trim_spaces(col)
    if Policy(policy) is Policy.NUMERIC:
        return decimal_comma(fill_missing(trimmed, "0"))
    return fill_missing(trimmed, NOT_PROVIDED)
