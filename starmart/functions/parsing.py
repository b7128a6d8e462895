"""Strict text-to-number parsing; anything that does not match gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.cleaning import as_column

AMOUNT_TYPE = T.DecimalType(18, 2)

# Published amounts use a decimal comma; raw exports use a decimal point.
# Patterns end in \z (end of input): Java's $ would also accept a trailing line break.
COMMA_AMOUNT_PATTERN = r"^-?[0-9]+(,[0-9]{1,2})?\z"
POINT_AMOUNT_PATTERN = r"^-?[0-9]+([.][0-9]{1,2})?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def parse_comma_amount(col: Column | str) -> Column:
    """'-12,5' to -12.50 as DECIMAL(18,2); NULL for '1,234,56', 'NULL' or NULL."""
    c = as_column(col)
    return F.when(
        c.rlike(COMMA_AMOUNT_PATTERN), F.translate(c, ",", ".").try_cast(AMOUNT_TYPE)
    )


def parse_point_amount(col: Column | str) -> Column:
    """'-12.5' to -12.50 as DECIMAL(18,2); NULL when the text is not such a number."""
    c = as_column(col)
    return F.when(c.rlike(POINT_AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE))


def parse_int(col: Column | str) -> Column:
    """Optional '-' then digits, within INT range; else NULL."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(T.IntegerType()))
