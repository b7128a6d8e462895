"""Streaming jobs over the landed lines.

The landed lines are read with ``readStream``; every job keeps its
checkpoint next to its sink, under the shared checkpoint folder, so a
stopped and restarted query resumes where it left off.

Stateful jobs use ``foreachBatch`` and write each micro-batch's output as
partition ``batch=<batch_id>`` with dynamic partition overwrite.  A batch
that is replayed after a failure (Structured Streaming replays the last
uncommitted batch with the same id) replaces its own partition, so the sink
neither loses nor repeats a delivery.  The deliveries seen so far are
recorded the same way, which is how redeliveries of an earlier file are
recognised in later batches.

Files can be read in another order than they landed.  A redelivery read before
the first delivery of its file is therefore written like any other, with its
``drop_id``, and left out when the sink is read after the first one came in.
The stateless late-line monitor uses the built-in exactly-once Parquet file sink.

Each ``run_*`` job processes everything available (``availableNow``) and
returns the sink's final contents.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import state_dir
from starmart.functions.dates import parse_dmy
from starmart.functions.parsing import parse_point_amount
from starmart.plans.increments import (
    STAGE_WITH_DROP,
    read_batches,
    stage_rows_for,
    write_batch,
)
from starmart.plans.sales_model import STAGE_COLUMNS
from starmart.sources.landed import (
    data_lines,
    deliveries,
    first_delivery_ids,
    lines_of,
    parse_dataset,
    read_landed_stream,
    redelivery_flags,
)
from starmart.sources.tables import INVOICE_LINES, read_table

DELIVERY_SCHEMA = "drop_id bigint, dataset string, file_name string, landed_at timestamp_ntz"


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class DeliveryLog:
    """Deliveries seen by a stream, one partition per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = posixpath.join(root, "deliveries")

    def record(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(deliveries(batch), self.root, batch_id)

    def all(self) -> DataFrame:
        return read_batches(self.spark, self.root, DELIVERY_SCHEMA).drop("batch")

    def first_only(self, rows: DataFrame) -> DataFrame:
        """Rows (with drop_id) of deliveries that are the first of their file so far."""
        return lines_of(rows, first_delivery_ids(self.all()))


# Stage rows from invoice drops -----------------------------------------------------


def stream_stage_from_drops(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Stage rows (with drop_id) of every first invoice delivery, as the
    deliveries stream in; returns the sink after all available input."""
    lookups = {n: read_table(spark, folder, n) for n in (
        "accounts", "divisions", "sales_regions", "account_addresses")}
    log = DeliveryLog(spark, root)
    sink = posixpath.join(root, "stage")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.record(batch, batch_id)
        lines = parse_dataset(log.first_only(batch), INVOICE_LINES)
        write_batch(stage_rows_for(lines, lookups), sink, batch_id)

    run_available(read_landed_stream(spark, folder), handle, posixpath.join(root, "checkpoint"))
    return log.first_only(read_batches(spark, sink, STAGE_WITH_DROP).drop("batch")).select(
        *STAGE_COLUMNS, "drop_id")


def run_stream_stage_from_drops(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stage_from_drops(spark, folder,
                                   state_dir(spark, "stream_stage_from_drops", folder))


# Landing volume per day ------------------------------------------------------------


VOLUME_SCHEMA = "drop_id bigint, data_lines bigint, chars bigint"


def stream_daily_landing_volume(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Deliveries, redeliveries, data lines and characters per dataset and
    landing day, from the stream; returns the final table."""
    log = DeliveryLog(spark, root)
    sink = posixpath.join(root, "volume")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.record(batch, batch_id)
        per_drop = batch.select("drop_id").distinct().join(
            data_lines(batch).groupBy("drop_id").agg(
                F.count(F.lit(1)).alias("data_lines"),
                F.sum(F.length("content")).cast("bigint").alias("chars"),
            ),
            "drop_id", "left",
        )
        write_batch(per_drop, sink, batch_id)

    run_available(read_landed_stream(spark, folder), handle, posixpath.join(root, "checkpoint"))
    volume = read_batches(spark, sink, VOLUME_SCHEMA).groupBy("drop_id").agg(
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("chars"),
    )
    flagged = redelivery_flags(log.all().distinct()).join(volume, "drop_id", "left")
    return flagged.groupBy("dataset", F.to_date("landed_at").alias("landing_day")).agg(
        F.countDistinct("drop_id").alias("deliveries"),
        F.countDistinct(F.when(F.col("is_redelivery"), F.col("drop_id"))).alias("redeliveries"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("chars"),
    )


def run_stream_daily_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    return stream_daily_landing_volume(spark, folder,
                                       state_dir(spark, "stream_daily_landing_volume", folder))


# Late lines ----------------------------------------------------------------------


def late_lines(landed: DataFrame, days: int = 30) -> DataFrame:
    """Invoice lines (every delivery) landing more than ``days`` after their
    order date; works on a stream or a batch."""
    parsed = parse_dataset(landed, INVOICE_LINES)
    order_date = parse_dmy(F.trim(F.col("date_key")))
    lateness = F.datediff(F.to_date("landed_at"), order_date)
    return (
        parsed.withColumn("lateness_days", lateness.cast("int"))
        .where(order_date.isNotNull() & (F.col("lateness_days") > days))
        .select("drop_id", "line_no", "file_name", "date_key", "landed_at", "lateness_days")
    )


def stream_late_line_monitor(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Invoice lines landing more than thirty days after their order date,
    written by the exactly-once file sink; returns the sink."""
    sink = posixpath.join(root, "late_lines")
    query = (
        late_lines(read_landed_stream(spark, folder))
        .writeStream.format("parquet")
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def run_stream_late_line_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return stream_late_line_monitor(spark, folder,
                                    state_dir(spark, "stream_late_line_monitor", folder))


# Distinct data lines ---------------------------------------------------------------


ARRIVALS_SCHEMA = ("dataset string, content string, first struct<landed_at: timestamp_ntz, "
                   "drop_id: bigint, line_no: bigint>, occurrences bigint")


def stream_dedupe_lines(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Each distinct (dataset, content) data line once, as of its first arrival,
    with its total number of copies; returns the final table.

    A batch adds one row per distinct line it holds and reads nothing written
    before; the earliest arrival over all batches is chosen on reading.
    """
    sink = posixpath.join(root, "arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = data_lines(batch).groupBy("dataset", "content").agg(
            F.min(F.struct("landed_at", "drop_id", "line_no")).alias("first"),
            F.count(F.lit(1)).alias("occurrences"),
        )
        write_batch(arrivals, sink, batch_id)

    run_available(read_landed_stream(spark, folder), handle, posixpath.join(root, "checkpoint"))
    lines = read_batches(spark, sink, ARRIVALS_SCHEMA).groupBy("dataset", "content").agg(
        F.min("first").alias("first"), F.sum("occurrences").cast("bigint").alias("occurrences"))
    return lines.select("dataset", "content", "first.drop_id", "first.line_no",
                        "first.landed_at", "occurrences")


def run_stream_dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_dedupe_lines(spark, folder, state_dir(spark, "stream_dedupe_lines", folder))


# Running totals per sales rep ------------------------------------------------------


def rep_partials(lines: DataFrame) -> DataFrame:
    """Lines and net amount per delivery and trimmed sales rep of parsed invoice lines."""
    amount = parse_point_amount(F.trim(F.col("sales_amount")))
    return lines.groupBy("drop_id", F.trim(F.col("sales_rep")).alias("sales_rep")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount).cast("decimal(28,2)").alias("net")
    )


def stream_sales_rep_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Running lines and net amount per sales rep over first invoice
    deliveries; returns the totals after all available input.

    Every delivery keeps its own totals, so those of a redelivery can be left out.
    """
    log = DeliveryLog(spark, root)
    sink = posixpath.join(root, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.record(batch, batch_id)
        lines = parse_dataset(log.first_only(batch), INVOICE_LINES)
        write_batch(rep_partials(lines), sink, batch_id)

    run_available(read_landed_stream(spark, folder), handle, posixpath.join(root, "checkpoint"))
    partials = read_batches(
        spark, sink, "drop_id bigint, sales_rep string, lines bigint, net decimal(28,2)")
    return log.first_only(partials).groupBy("sales_rep").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(28,2)").alias("net"),
    )


def run_stream_sales_rep_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales_rep_counts(spark, folder,
                                   state_dir(spark, "stream_sales_rep_counts", folder))
