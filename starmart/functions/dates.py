"""Calendar parts of ``dd/MM/yyyy`` strings and a strict date parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleaning import as_column

# Month text to quarter text; every other value, NULL included, is 'Unknown'.
QUARTER_OF_MONTH = {
    "1": ("01", "02", "03"),
    "2": ("04", "05", "06"),
    "3": ("07", "08", "09"),
    "4": ("10", "11", "12"),
}
UNKNOWN_QUARTER = "Unknown"

DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def split_part(col: Column | str, index: int, sep: str = "/") -> Column:
    """Element ``index`` (0-based) of the split text, NULL when absent.

    ``F.get`` returns NULL past the end even under ANSI mode, where
    ``getItem`` would raise.
    """
    return F.get(F.split(as_column(col), sep), index)


def date_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_day``, ``_month`` and ``_year``: split on '/', not parsed."""
    return df.withColumns(
        {
            f"{prefix}_year": split_part(column, 2),
            f"{prefix}_month": split_part(column, 1),
            f"{prefix}_day": split_part(column, 0),
        }
    )


def month_to_quarter(month: Column | str) -> Column:
    """'01'..'12' to '1'..'4'; anything else gives 'Unknown'."""
    m = as_column(month)
    expr = None
    for quarter, months in QUARTER_OF_MONTH.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(quarter)) if expr is None else expr.when(cond, F.lit(quarter))
    return expr.otherwise(F.lit(UNKNOWN_QUARTER))


def parse_dmy(col: Column | str) -> Column:
    """A DATE for two-digit day '/' two-digit month '/' four-digit year naming a
    real calendar date; NULL for anything else."""
    c = as_column(col)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))
