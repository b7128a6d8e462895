"""Quarantine landed data lines whose field count does not fit their dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import state_dir
from starmart.plans.pipeline import materialize
from starmart.sources.landed import data_lines, parse_dataset, read_landed
from starmart.sources.tables import RAW_SOURCES, SOURCES_BY_NAME

LANDED_DATASETS = ("invoice_lines", "accounts", "account_addresses")


def field_count_checks(landed: DataFrame) -> DataFrame:
    """Data lines of the landed datasets with field_count and expected count."""
    specs = {s.name: s for s in RAW_SOURCES if s.name in LANDED_DATASETS}
    sep_pattern = F.when(F.col("dataset") == "invoice_lines", F.lit(";")).otherwise(F.lit(","))
    expected = F.create_map(*[x for s in specs.values()
                              for x in (F.lit(s.name), F.lit(len(s.columns)))])
    lines = data_lines(landed.where(F.col("dataset").isin(*specs)))
    return lines.withColumn(
        "field_count", F.size(F.split(F.col("content"), sep_pattern, -1)).cast("int")
    ).withColumn("expected", expected[F.col("dataset")])


def split_malformed(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good data lines, quarantined lines with reason and field count)."""
    checked = field_count_checks(landed)
    good = checked.where(F.col("field_count") == F.col("expected")).drop("field_count",
                                                                         "expected")
    bad = checked.where(F.col("field_count") != F.col("expected")).select(
        "drop_id", "line_no", "dataset", "file_name",
        F.when(F.col("field_count") < F.col("expected"), "short").otherwise("long").alias(
            "reason"),
        "field_count",
        F.col("content").alias("line"),
    )
    return good, bad


def run_quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the good lines of each dataset parsed into its columns, and the
    malformed lines as a quarantine table; the malformed lines."""
    good, malformed = split_malformed(read_landed(spark, folder))
    root = state_dir(spark, "quarantine_malformed_lines", folder)
    for name in LANDED_DATASETS:
        materialize(parse_dataset(good, SOURCES_BY_NAME[name]), f"{root}/parsed/{name}")
    return materialize(malformed, f"{root}/quarantine")


QUARANTINE_MALFORMED_LINES_SQL = """
WITH d AS (
  SELECT drop_id, line_no, dataset, file_name, regexp_replace(line, '\\r$', '') AS content,
    CASE dataset WHEN 'invoice_lines' THEN 21 WHEN 'accounts' THEN 12 ELSE 9 END AS expected,
    CASE dataset WHEN 'invoice_lines' THEN ';' ELSE ',' END AS sep
  FROM landed_lines
  WHERE line_no <> 1 AND dataset IN ('invoice_lines', 'accounts', 'account_addresses'))
SELECT drop_id, line_no, dataset, file_name,
  CASE WHEN n < expected THEN 'short' ELSE 'long' END AS reason, n AS field_count,
  content AS line
FROM (SELECT *, CAST(len(string_split(content, sep)) AS INTEGER) AS n FROM d
      WHERE content <> '') x
WHERE n <> expected
"""
