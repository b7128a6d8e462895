"""Incremental loads from landed deliveries: upserts, history, fact merge, stage.

Every job applies only the first delivery of each file (redeliveries are
ignored), keeps a record of the deliveries it has applied next to its
target, and can be stopped at any point and run again: the rerun neither
loses nor repeats a delivery.

* Account and address masters are kept in buckets by key, of which an update
  rewrites those it touches; the account history is rewritten as a new
  committed version.  Both list the applied deliveries with each version.
* Append-only targets (stage rows, fact rows) are partitioned by batch and
  written with dynamic partition overwrite: replaying a batch replaces its
  own partition, so nothing is appended twice.

Upserts never sort a key's lines in one task: the winning line per key is
chosen with ``max_by`` over (landed_at, drop_id, line_no), an aggregate that
combines on every partition before the shuffle.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.context import checkpoint_root, state_dir
from starmart.plans.sales_model import FACT_COLUMNS, STAGE_COLUMNS, build_stage_from, fact_sales
from starmart.sources.bucketed import BucketedTable
from starmart.sources.landed import (
    deliveries,
    first_delivery_ids,
    lines_of,
    parse_dataset,
    read_landed,
)
from starmart.sources.tables import (
    ACCOUNT_ADDRESSES,
    ACCOUNTS,
    INVOICE_LINES,
    SourceSpec,
    read_table,
)
from starmart.sources.versioned import (
    committed_versions,
    path_exists,
    read_version,
    touch,
    write_version,
)

ORDER = ("landed_at", "drop_id", "line_no")


def first_deliveries_of(landed: DataFrame, dataset: str) -> DataFrame:
    """First deliveries of ``dataset``: drop_id, landed_at (one row each)."""
    delivered = deliveries(landed)
    firsts = first_delivery_ids(delivered)
    return delivered.join(firsts, "drop_id", "left_semi").where(
        F.col("dataset") == dataset
    ).select("drop_id", "landed_at")


def upsert_by_key(base: DataFrame, lines: DataFrame, spec: SourceSpec, key: str) -> DataFrame:
    """Apply ``lines`` (with landed_at, drop_id, line_no) to ``base`` in order.

    The last line of a non-NULL key replaces every base row of that key;
    NULL-key lines match nothing and are added as they are.
    """
    cols = list(spec.columns)
    keyed = lines.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*ORDER)).alias("__row")
    ).select("__row.*")
    unkeyed = lines.where(F.col(key).isNull()).select(*cols)
    kept = base.join(latest.select(F.col(key).alias("__k")), base[key] == F.col("__k"),
                     "left_anti")
    return reduce(DataFrame.unionByName, [kept.select(*cols), latest.select(*cols), unkeyed])


class MasterTable:
    """A table under ``root`` rewritten as a whole, with the deliveries applied to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_root = posixpath.join(root, "rows")
        self.log_root = posixpath.join(root, "applied")

    def current(self, initial: DataFrame) -> tuple[int, DataFrame, DataFrame]:
        """(version, rows, applied drop_ids); version 0 is ``initial``."""
        rows_v = committed_versions(self.spark, self.rows_root)
        log_v = set(committed_versions(self.spark, self.log_root))
        done = [v for v in rows_v if v in log_v]
        if not done:
            empty = self.spark.createDataFrame([], "drop_id bigint")
            return 0, initial, empty
        v = done[-1]
        return v, read_version(self.spark, self.rows_root, v), read_version(
            self.spark, self.log_root, v)

    def commit(self, version: int, rows: DataFrame, applied: DataFrame) -> DataFrame:
        """Write rows, then the delivery log; a version counts once both exist."""
        written = write_version(rows, self.rows_root, version)
        write_version(applied, self.log_root, version)
        return written


def upsert_master(spark: SparkSession, root: str, initial: DataFrame, landed: DataFrame,
                  spec: SourceSpec, key: str) -> DataFrame:
    """Apply every first delivery of ``spec`` not yet applied; return the master.

    The first run spreads ``initial`` over buckets by key; later ones read and rewrite
    only the buckets that new lines have keys in.
    """
    table = BucketedTable(spark, root, spec.schema, key)
    begun = table.version is not None
    applied = table.notes if begun else spark.createDataFrame([], "drop_id bigint")
    pending_ids = first_deliveries_of(landed, spec.name).select("drop_id").join(applied, "drop_id", "left_anti")
    if pending_ids.limit(1).count() == 0:
        return table.rows() if begun else initial
    lines = parse_dataset(lines_of(landed, pending_ids), spec,
                          exact_fields=True)
    touched = table.touched(lines) if begun else set()
    updated = upsert_by_key(table.rows(touched) if begun else initial, lines, spec, key)
    table.replace(updated, touched, applied.unionByName(pending_ids).distinct())
    return table.rows()


def run_upsert_account_master(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_master(
        spark, state_dir(spark, "upsert_account_master", folder),
        read_table(spark, folder, "accounts"), read_landed(spark, folder), ACCOUNTS,
        "customer_key",
    )


def run_upsert_address_master(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_master(
        spark, state_dir(spark, "upsert_address_master", folder),
        read_table(spark, folder, "account_addresses"), read_landed(spark, folder),
        ACCOUNT_ADDRESSES, "address_number",
    )


# Account history (type-2 slowly changing dimension) ------------------------------


HISTORY_TS = T.TimestampNTZType()


def account_history(initial: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each account with validity intervals.

    ``initial`` holds the versions current before ``lines``: the 12 account
    columns and optionally ``valid_from`` (NULL when absent).  For a first
    run they are the distinct account rows; later runs pass the current
    versions of the stored history.  Lines
    (with landed_at, drop_id, line_no) are applied in order per key: a line
    equal to a current version of its key changes nothing; otherwise the
    current versions close at its landing time and the line opens a new one.
    NULL keys match nothing: each such line is its own version.

    Per key, only the ordered sequence of distinct "states" matters, so each
    key's lines are reduced with window functions over that key's lines
    (bounded by the deliveries that touch the key), never over the table.
    """
    cols = list(ACCOUNTS.columns)
    valid_from = (F.col("valid_from").cast(HISTORY_TS) if "valid_from" in initial.columns
                  else F.lit(None).cast(HISTORY_TS))
    base = initial.select(*cols, valid_from.alias("valid_from"))
    row = F.struct(*cols)
    keyed = lines.where(F.col("customer_key").isNotNull())
    w = Window.partitionBy("customer_key").orderBy(*ORDER)
    # Until a key's first change its current versions are its base rows; from
    # then on the current version is always the key's previous line.
    base_rows = base.groupBy("customer_key").agg(F.collect_set(row).alias("__base"))
    tagged = (
        keyed.withColumn("__row", row)
        .join(base_rows, "customer_key", "left")
        .withColumn("__in_base",
                    F.coalesce(F.array_contains(F.col("__base"), F.col("__row")), F.lit(False)))
        .withColumn("__prev", F.lag("__row").over(w))
        .withColumn("__changed_before", F.coalesce(
            F.max((~F.col("__in_base")).cast("int")).over(
                w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0)
    )
    unchanged = F.when(F.col("__changed_before"), F.col("__prev") == F.col("__row")).otherwise(
        F.col("__in_base"))
    applied = tagged.where(~unchanged).select(*cols, "landed_at", "drop_id", "line_no")
    wa = Window.partitionBy("customer_key").orderBy(*ORDER)
    opened = applied.withColumn("valid_from", F.col("landed_at").cast(HISTORY_TS)).withColumn(
        "valid_to", F.lead("landed_at").over(wa).cast(HISTORY_TS)
    )
    first_change = applied.groupBy("customer_key").agg(
        F.min("landed_at").cast(HISTORY_TS).alias("__closed_at")
    )
    initial_versions = base.join(first_change, "customer_key", "left").select(
        *cols, "valid_from", F.col("__closed_at").alias("valid_to"),
    )
    null_lines = lines.where(F.col("customer_key").isNull()).select(
        *cols, F.col("landed_at").cast(HISTORY_TS).alias("valid_from"),
        F.lit(None).cast(HISTORY_TS).alias("valid_to"),
    )
    versions = reduce(DataFrame.unionByName, [
        initial_versions, opened.select(*cols, "valid_from", "valid_to"), null_lines,
    ])
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def run_customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history_scd2(spark, folder,
                                 state_dir(spark, "customer_history_scd2", folder))


def customer_history_scd2(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Merge the first account deliveries not yet applied into the history.

    Closed versions are kept as they are; the pending lines are applied to
    the current versions only, and the result is committed as the next
    version of the history together with the applied-delivery log.
    """
    table = MasterTable(spark, root)
    landed = read_landed(spark, folder)
    version, stored, applied = table.current(None)
    pending = first_deliveries_of(landed, "accounts").join(applied, "drop_id", "left_anti")
    if version and pending.limit(1).count() == 0:
        return stored
    lines = parse_dataset(lines_of(landed, pending),
                          ACCOUNTS, exact_fields=True)
    if version:
        closed = stored.where(F.col("valid_to").isNotNull())
        current = stored.where(F.col("valid_to").isNull()).drop("valid_to", "is_current")
        history = closed.unionByName(account_history(current, lines))
    else:
        history = account_history(read_table(spark, folder, "accounts").distinct(), lines)
    return table.commit(version + 1, history,
                        applied.unionByName(pending.select("drop_id")).distinct())


# Fact merge and incremental stage ------------------------------------------------


def _lookups(spark: SparkSession, folder: str) -> dict:
    return {n: read_table(spark, folder, n) for n in (
        "accounts", "divisions", "sales_regions", "account_addresses")}


def stage_rows_for(lines: DataFrame, lookups: dict, extra=("drop_id",)) -> DataFrame:
    """Stage rows of parsed invoice lines with the given lookup tables."""
    return build_stage_from(
        lookups["accounts"], lines, lookups["divisions"], lookups["sales_regions"],
        lookups["account_addresses"], extra_line_columns=tuple(extra),
    )


def _batch_id(pending: DataFrame) -> int:
    return pending.agg(F.min("drop_id")).first()[0]


def write_batch(df: DataFrame, root: str, batch: int, *within: str) -> None:
    """Replace partition ``batch=<batch>`` of the dataset at ``root``, itself
    partitioned by the columns ``within``."""
    (
        df.withColumn("batch", F.lit(batch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", *within)
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches of a batch-partitioned dataset (empty when none was written)."""
    full = schema + ", batch bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def with_order_month(fact: DataFrame) -> DataFrame:
    """Fact rows with order_month, ``yyyy-MM`` of date_key or ``other``."""
    month = F.regexp_replace("date_key", r"^[0-9]{2}/(0[1-9]|1[0-2])/([0-9]{4})\z", "$2-$1")
    dated = month.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    return fact.withColumn("order_month", F.when(dated, month).otherwise("other"))


def rows_of_months(target: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows of ``target`` in the order months that ``fact`` touches; both have order_month.

    Months are few (twelve a year), and naming them lets the scan skip the others.
    """
    months = [r[0] for r in fact.select("order_month").distinct().collect()]
    return target.where(F.col("order_month").isin(months))


def merge_fact_increment(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Merge fact rows of new first invoice deliveries into the fact target.

    The target is partitioned by order month, so a delivery is compared only
    with the months it has rows in.
    """
    fact_schema = ", ".join(f"`{c}` string" for c in (*FACT_COLUMNS, "order_month"))
    target_root = posixpath.join(root, "fact")
    log_root = posixpath.join(root, "merged")
    lookups = _lookups(spark, folder)
    # The months of the first batch are moved into place one by one; the mark follows the last.
    begun = posixpath.join(root, "fact_begun")
    if not path_exists(spark, begun):
        base = fact_sales(build_stage_from(
            lookups["accounts"], read_table(spark, folder, "invoice_lines"),
            lookups["divisions"], lookups["sales_regions"], lookups["account_addresses"]))
        write_batch(with_order_month(base).hint("rebalance", "order_month"), target_root, 0,
                    "order_month")
        touch(spark, begun)
    landed = read_landed(spark, folder)
    merged = read_batches(spark, log_root, "drop_id bigint")
    pending = first_deliveries_of(landed, "invoice_lines").join(
        merged.select("drop_id"), "drop_id", "left_anti")
    if pending.limit(1).count() > 0:
        batch = _batch_id(pending)
        lines = parse_dataset(lines_of(landed, pending), INVOICE_LINES)
        checkpoint_root(spark)
        candidates = with_order_month(
            fact_sales(stage_rows_for(lines, lookups, extra=()))).checkpoint()
        target = read_batches(spark, target_root, fact_schema).where(F.col("batch") != batch)
        existing = rows_of_months(target, candidates).select(*candidates.columns)
        write_batch(candidates.subtract(existing), target_root, batch, "order_month")
        write_batch(pending.select("drop_id"), log_root, batch)
    return read_batches(spark, target_root, fact_schema).select(*FACT_COLUMNS)


def run_merge_fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    return merge_fact_increment(spark, folder, state_dir(spark, "merge_fact_increment", folder))


STAGE_WITH_DROP = ", ".join(f"`{c}` string" for c in STAGE_COLUMNS) + ", drop_id bigint"


def incremental_stage_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Append stage rows of first invoice deliveries not yet loaded.

    Target rows are partitioned by batch; the processed-delivery record is a
    second dataset with the same batches, written after the rows.
    """
    target_root = posixpath.join(root, "stage")
    log_root = posixpath.join(root, "processed")
    landed = read_landed(spark, folder)
    processed = read_batches(spark, log_root, "drop_id bigint")
    pending = first_deliveries_of(landed, "invoice_lines").join(
        processed.select("drop_id"), "drop_id", "left_anti")
    if pending.limit(1).count() > 0:
        batch = _batch_id(pending)
        lines = parse_dataset(lines_of(landed, pending), INVOICE_LINES)
        write_batch(stage_rows_for(lines, _lookups(spark, folder)), target_root, batch)
        write_batch(pending.select("drop_id"), log_root, batch)
    return read_batches(spark, target_root, STAGE_WITH_DROP).drop("batch")


def run_incremental_stage_load(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_stage_load(spark, folder,
                                  state_dir(spark, "incremental_stage_load", folder))
