"""Plain delimited text: one field separator, no quoting, ``\\N`` for NULL.

In this format an empty field is ``''``, ``\\N`` is NULL, a short line is
padded with NULL, extra fields are dropped and quotes are ordinary
characters.  Spark's CSV reader cannot read it faithfully (it turns an empty
field into NULL), so each file is read as whole lines, one header line per
file skipped, and the fields are cut out with ``split``/``get``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"
# A character assumed absent from the data, so a whole line reads as one field.
WHOLE_LINE_SEP = "\x01"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return (CRLF text)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str) -> Column:
    """All fields of ``line``, split on the literal ``sep``, empty ones kept."""
    return F.split(line, re.escape(sep), -1)


def field_values(fields: Column, columns: Sequence[str]) -> list[Column]:
    """Positional columns from a field array: missing fields and ``\\N`` are NULL."""
    return [F.nullif(F.get(fields, i), F.lit(NULL_TOKEN)).alias(c) for i, c in enumerate(columns)]


def parse_lines(df: DataFrame, line_col: str, columns: Sequence[str], sep: str,
                keep: Sequence[str] = ()) -> DataFrame:
    """Parse a column of text lines into positional string columns.

    Blank lines (after one trailing CR is removed) are dropped; ``keep``
    columns are carried along.
    """
    line = strip_one_cr(F.col(line_col))
    fields = split_fields(F.col("__line"), sep)
    return (
        df.withColumn("__line", line)
        .where(F.col("__line") != "")
        .select(*keep, *field_values(fields, columns))
    )


def read_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Every line of the text files under ``path`` as column ``line``,
    skipping one header line per file."""
    return (
        spark.read.schema("line string")
        .options(sep=WHOLE_LINE_SEP, quote="", escape="", header=str(header).lower(),
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                 multiLine="false", mode="PERMISSIVE")
        .csv(path)
    )


def scan_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str) -> DataFrame:
    """Read delimited text files into positional nullable string columns."""
    return parse_lines(read_lines(spark, path), "line", columns, sep)


def field_count(line: Column, sep: str) -> Column:
    """Number of fields in ``line`` (an empty line has one)."""
    return F.size(split_fields(line, sep))
