"""Landed text deliveries: one row per physical line of a delivered file.

A delivery (``drop_id``) is one file as it arrived.  A file can arrive more
than once; the first delivery of a file name is the earliest by
``(landed_at, drop_id)`` and later ones are redeliveries.  Line 1 of every
delivery is a header; a data line is any other line that is not empty once
one trailing carriage return is removed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from starmart.sources.delimited import field_values, split_fields, strip_one_cr
from starmart.sources.tables import ACCOUNT_ADDRESSES, ACCOUNTS, INVOICE_LINES, SourceSpec

LANDED_SCHEMA = (
    "drop_id bigint, dataset string, file_name string, landed_at timestamp_ntz, "
    "line_no bigint, line string"
)
LANDED_TABLE = "landed_lines"


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{LANDED_TABLE}.parquet"))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_landed_stream(spark: SparkSession, folder: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """The landed lines as a stream source.

    ``<folder>/landed_lines.parquet`` may be a single file or a directory
    that keeps receiving files as deliveries land.  A micro-batch takes all
    waiting files unless ``files_per_batch`` limits it.
    """
    table = posixpath.join(folder, f"{LANDED_TABLE}.parquet")
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{LANDED_TABLE}.parquet").parquet(folder)


def data_lines(landed: DataFrame) -> DataFrame:
    """Data lines with ``content``: the line without one trailing CR."""
    return (
        landed.where(F.col("line_no") != 1)
        .withColumn("content", strip_one_cr(F.col("line")))
        .where(F.col("content") != "")
    )


def deliveries(landed: DataFrame) -> DataFrame:
    """One row per delivery: drop_id, dataset, file_name, landed_at."""
    return landed.groupBy("drop_id").agg(
        F.first("dataset").alias("dataset"),
        F.first("file_name").alias("file_name"),
        F.first("landed_at").alias("landed_at"),
    )


def first_delivery_ids(delivered: DataFrame) -> DataFrame:
    """drop_id of the first delivery of every file name (one row per file)."""
    first = delivered.groupBy("file_name").agg(
        F.min(F.struct("landed_at", "drop_id")).alias("__first")
    )
    return first.select(F.col("__first.drop_id").alias("drop_id"))


def redelivery_flags(delivered: DataFrame) -> DataFrame:
    """Deliveries with ``is_redelivery``: an earlier delivery had the same name."""
    first = first_delivery_ids(delivered).withColumn("__first", F.lit(True))
    return delivered.join(first, "drop_id", "left").withColumn(
        "is_redelivery", F.col("__first").isNull()
    ).drop("__first")


def lines_of(lines: DataFrame, drop_ids: DataFrame) -> DataFrame:
    """The lines whose ``drop_id`` is in ``drop_ids``.

    The id set has one row per delivered file; it is broadcast when a
    bounded count shows it is small, so a delivery holding a large share of
    the lines is never gathered into one join task.
    """
    ids = drop_ids.select("drop_id").distinct()
    if has_at_most(ids, DEFAULT_BROADCAST_ROWS):
        ids = F.broadcast(ids)
    return lines.join(ids, "drop_id", "left_semi")


def parse_dataset(lines: DataFrame, spec: SourceSpec, exact_fields: bool = False,
                  keep=("drop_id", "line_no", "landed_at", "file_name")) -> DataFrame:
    """Data lines of ``spec``'s dataset parsed into its positional columns.

    Short lines are padded with NULL and extra fields dropped, unless
    ``exact_fields`` keeps only lines with exactly the schema's field count.
    """
    rows = data_lines(lines.where(F.col("dataset") == spec.name))
    fields = split_fields(F.col("content"), spec.sep)
    if exact_fields:
        rows = rows.where(F.size(fields) == len(spec.columns))
    return rows.select(*keep, *field_values(fields, spec.columns))


def scan_delimited_lines(landed: DataFrame) -> DataFrame:
    """Every data line as drop_id, line_no, dataset and fields, its dataset's values in order.

    Missing fields are NULL, extra ones are dropped, and redeliveries count like others.
    """
    fields = F.lit(None).cast("array<string>")
    for spec in (INVOICE_LINES, ACCOUNTS, ACCOUNT_ADDRESSES):
        values = F.array(*field_values(split_fields(F.col("content"), spec.sep), spec.columns))
        fields = F.when(F.col("dataset") == spec.name, values).otherwise(fields)
    return data_lines(landed).select("drop_id", "line_no", "dataset", fields.alias("fields")).where("fields IS NOT NULL")


def run_scan_delimited_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_delimited_lines(read_landed(spark, folder))
