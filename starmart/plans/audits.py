"""Data-quality audits of the raw tables and the published model.

Each audit is an aggregation that runs before any join: lines are counted per
key on every partition first, so a customer holding a large share of the
lines reaches the join as a single row, not as its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import state_dir
from starmart.functions.cleaning import NOT_PROVIDED
from starmart.functions.dates import parse_dmy
from starmart.functions.hashing import content_key
from starmart.functions.parsing import DIGITS_PATTERN, INTEGER_PATTERN, POINT_AMOUNT_PATTERN
from starmart.operators.repeats import single_and_others
from starmart.plans.pipeline import materialize
from starmart.plans.sales_model import (
    DERIVED_COLUMNS,
    NUMERIC_COLUMNS,
    STAGE_COLUMNS,
    dim_customer,
    dim_location,
    dim_time,
    fact_sales,
    stage_of,
    typed_fact_of,
)
from starmart.sources.tables import INVOICE_LINE_COLUMNS, read_table


def _count() -> Column:
    return F.count(F.lit(1))


def orphan_sales_audit(invoice_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Line keys matching no account key, with line counts and whether trimming
    U+0020 on both sides would have matched."""
    per_key = invoice_lines.groupBy("customer_key").agg(_count().alias("line_count"))
    account_keys = accounts.select(F.col("customer_key").alias("__k")).distinct()
    orphans = per_key.join(account_keys, per_key["customer_key"] == account_keys["__k"],
                           "left_anti")
    trimmed = accounts.select(F.trim("customer_key").alias("__t")).distinct()
    matched = orphans.join(trimmed, F.trim(orphans["customer_key"]) == trimmed["__t"], "left")
    return matched.select(
        "customer_key", "line_count", F.col("__t").isNotNull().alias("trimmed_match")
    )


# Unicode white space and separators (tab, CR, no-break space, ...) at either end.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalized_key(col: str) -> Column:
    """``col`` without white space of any kind at either end and without
    leading zeros (a lone '0' stays)."""
    trimmed = F.regexp_replace(F.col(col), _EDGE_SPACE, "")
    return F.regexp_replace(trimmed, r"^0+([0-9])", "$1")


def orphan_key_recovery(invoice_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each raw orphan line key: its normalized form, its lines, and how
    many distinct account keys share that normalized form.

    A key with ``matching_accounts`` above 0 would be recovered by a join on
    normalized keys (more than 1 means the normalization is ambiguous).
    """
    per_key = invoice_lines.groupBy("customer_key").agg(_count().alias("line_count"))
    account_keys = accounts.select(F.col("customer_key").alias("__k")).distinct()
    orphans = per_key.join(account_keys, per_key["customer_key"] == account_keys["__k"],
                           "left_anti").withColumn("normalized_key", normalized_key("customer_key"))
    normalized = account_keys.select(normalized_key("__k").alias("__n"), "__k").groupBy(
        "__n").agg(F.countDistinct("__k").alias("matching_accounts"))
    out = orphans.join(normalized, orphans["normalized_key"] == normalized["__n"], "left")
    return out.select("customer_key", "normalized_key", "line_count",
                      F.coalesce("matching_accounts", F.lit(0)).alias("matching_accounts"))


def lookup_miss_audit(accounts: DataFrame, divisions: DataFrame, sales_regions: DataFrame,
                      account_addresses: DataFrame) -> DataFrame:
    """Account lookup values finding no lookup row; NULL never matches."""
    lookups = (
        ("division", "division", divisions),
        ("region", "region_code", sales_regions),
        ("address", "address_number", account_addresses),
    )
    parts = []
    for name, key, table in lookups:
        per_value = accounts.groupBy(F.col(key).alias("key_value")).agg(
            _count().alias("account_rows")
        )
        keys = table.select(F.col(key).alias("__k")).distinct()
        misses = per_value.join(keys, per_value["key_value"] == keys["__k"], "left_anti")
        parts.append(misses.select(F.lit(name).alias("lookup"), "key_value", "account_rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL keys held by more than one row, with how many distinct rows."""
    parts = []
    for name, (df, key) in tables.items():
        whole = F.struct(*[F.col(c) for c in df.columns])
        out = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(_count().alias("copies"), F.countDistinct(whole).alias("distinct_rows"))
            .where(F.col("copies") > 1)
        )
        parts.append(out.select(F.lit(name).alias("table_name"), "key_value", "copies",
                                "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def invoice_line_checks() -> list[tuple[str, Column]]:
    """(check name, failed) for each field check, on values trimmed of U+0020."""
    def t(c: str) -> Column:
        return F.trim(F.col(c))

    def fails(c: str, pattern: str) -> Column:
        return F.coalesce(~t(c).rlike(pattern), F.lit(True))

    ck = t("customer_key")
    return [
        ("customer_key", ck.isNull() | (ck == "") | (F.lower(ck) == "null")),
        ("date_key", parse_dmy(t("date_key")).isNull()),
        ("invoice_date", parse_dmy(t("invoice_date")).isNull()),
        ("invoice_number", fails("invoice_number", DIGITS_PATTERN)),
        ("order_number", fails("order_number", DIGITS_PATTERN)),
        ("sales_quantity", fails("sales_quantity", INTEGER_PATTERN)),
        ("sales_amount", fails("sales_amount", POINT_AMOUNT_PATTERN)),
    ]


def validate_invoice_lines(invoice_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (passing lines unchanged, quarantined lines + failures)."""
    failures = F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in invoice_line_checks()]),
        lambda x: x.isNotNull(),
    )
    tagged = invoice_lines.withColumn("failures", failures)
    good = tagged.where(F.size("failures") == 0).drop("failures")
    bad = tagged.where(F.size("failures") > 0)
    return good, bad


def exact_duplicate_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """Groups of identical raw lines (NULL equal to NULL) with more than one copy."""
    _, others = single_and_others(invoice_lines.select(*INVOICE_LINE_COLUMNS))
    return (
        others.groupBy(*INVOICE_LINE_COLUMNS)
        .agg(_count().alias("copies"))
        .where(F.col("copies") > 1)
    )


def dimension_row_keys(location: DataFrame) -> DataFrame:
    """dim_location rows with a SHA-256 key of their full contents."""
    cols = ("city", "country", "state", "region_code", "region_name")
    return location.select(*cols, content_key(cols).alias("location_key"))


def price_consistency_check(typed: DataFrame) -> DataFrame:
    """Rows whose gross or net amount disagrees with price, quantity and discount."""
    d = "decimal(28,2)"
    gross_expected = (F.col("list_price") * F.col("quantity")).cast(d)
    net_expected = (F.col("gross_amount") - F.col("discount")).cast(d)
    checks = F.array(
        F.when(
            F.col("list_price").isNotNull() & F.col("quantity").isNotNull()
            & F.col("gross_amount").isNotNull() & (gross_expected != F.col("gross_amount")),
            F.struct(F.lit("gross").alias("check"), gross_expected.alias("expected"),
                     F.col("gross_amount").cast(d).alias("actual")),
        ),
        F.when(
            F.col("gross_amount").isNotNull() & F.col("discount").isNotNull()
            & F.col("net_amount").isNotNull() & (net_expected != F.col("net_amount")),
            F.struct(F.lit("net").alias("check"), net_expected.alias("expected"),
                     F.col("net_amount").cast(d).alias("actual")),
        ),
    )
    return (
        typed.select("order_number", "line_number", "invoice_number",
                     F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("c"))
        .select("order_number", "line_number", "invoice_number", "c.check", "c.expected",
                "c.actual")
    )


def stage_column_profile(stage: DataFrame) -> DataFrame:
    """NULLs, filled defaults and distinct values of every stage column.

    The stage is unpivoted to (column, value) and counted per value first, so
    the work is one aggregation whatever the number of columns, and frequent
    values collapse on each partition before the shuffle.
    """
    long = stage.select(*STAGE_COLUMNS).unpivot(
        [], list(STAGE_COLUMNS), "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(_count().alias("n"))
    default = F.when(F.col("column_name").isin(*NUMERIC_COLUMNS), F.lit("0")).otherwise(
        F.lit(NOT_PROVIDED)
    )
    policy = (
        F.when(F.col("column_name").isin(*NUMERIC_COLUMNS), "numeric")
        .when(F.col("column_name").isin(*DERIVED_COLUMNS), "derived")
        .otherwise("text")
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast(
            "bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == default, F.col("n"))), F.lit(0)).cast(
            "bigint").alias("defaults"),
        F.count("value").alias("distinct_values"),
    )
    # An empty stage has no values, yet every column gets its row.
    columns = stage.sparkSession.createDataFrame([(c,) for c in STAGE_COLUMNS],
                                                 "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("rows", "nulls", "defaults", "distinct_values")]
    return columns.join(profile, "column_name", "left").select(
        "column_name", policy.alias("policy"), *counts)


def row_flow_reconciliation(invoice_lines: DataFrame, accounts: DataFrame,
                            stage: DataFrame) -> DataFrame:
    """Row counts from raw lines through stage, fact and dimensions."""
    per_key = invoice_lines.groupBy("customer_key").agg(_count().alias("n"))
    keys = accounts.select(F.col("customer_key").alias("__k")).distinct()
    flagged = per_key.join(keys, per_key["customer_key"] == keys["__k"], "left")
    line_counts = flagged.agg(
        F.sum("n").alias("raw_lines"),
        F.sum(F.when(F.col("__k").isNotNull(), F.col("n")).otherwise(0)).alias("matched_lines"),
    )
    raw = line_counts.select(
        F.stack(
            F.lit(3),
            F.lit("raw_lines"), F.coalesce("raw_lines", F.lit(0)),
            F.lit("matched_lines"), F.coalesce("matched_lines", F.lit(0)),
            F.lit("orphan_lines"),
            F.coalesce(F.col("raw_lines") - F.col("matched_lines"), F.lit(0)),
        ).alias("metric", "value")
    )
    counted = [
        ("stage_rows", stage), ("fact_rows", fact_sales(stage)),
        ("dim_customer_rows", dim_customer(stage)), ("dim_location_rows", dim_location(stage)),
        ("dim_time_rows", dim_time(stage)),
    ]
    parts = [raw] + [
        df.agg(_count().alias("value")).select(F.lit(name).alias("metric"), "value")
        for name, df in counted
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("metric", F.col("value").cast("bigint"))


# Jobs over a folder of raw tables ---------------------------------------------------


def run_orphan_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_sales_audit(read_table(spark, folder, "invoice_lines"),
                              read_table(spark, folder, "accounts"))


def run_orphan_key_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_key_recovery(read_table(spark, folder, "invoice_lines"),
                               read_table(spark, folder, "accounts"))


def run_lookup_miss_audit(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_miss_audit(*(read_table(spark, folder, n) for n in (
        "accounts", "divisions", "sales_regions", "account_addresses")))


def run_duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    keys = {"accounts": "customer_key", "account_addresses": "address_number",
            "divisions": "division", "sales_regions": "region_code"}
    return duplicate_key_audit(
        {name: (read_table(spark, folder, name), key) for name, key in keys.items()}
    )


def run_validate_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the passing lines and the failing ones as two tables; the failing ones."""
    passing, failing = validate_invoice_lines(read_table(spark, folder, "invoice_lines"))
    root = state_dir(spark, "validate_invoice_lines", folder)
    materialize(passing, f"{root}/passed")
    return materialize(failing, f"{root}/quarantine")


def run_exact_duplicate_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicate_invoice_lines(read_table(spark, folder, "invoice_lines"))


def run_dimension_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_row_keys(dim_location(stage_of(spark, folder)))


def run_price_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return price_consistency_check(typed_fact_of(spark, folder))


def run_stage_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stage_column_profile(stage_of(spark, folder))


def run_row_flow_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over a stage written once, so the five stage-based counts do not
    each rebuild it."""
    stage = materialize(stage_of(spark, folder),
                        f"{state_dir(spark, 'row_flow_work', folder)}/stage")
    return row_flow_reconciliation(read_table(spark, folder, "invoice_lines"),
                                   read_table(spark, folder, "accounts"), stage)
