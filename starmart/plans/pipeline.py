"""The whole publish job: stage once, fact and dimensions, CSV outputs, checks.

The stage is built once and written as Parquet to a folder of this run under
the shared checkpoint directory; the fact and the dimensions are derived from
that written copy, so nothing is recomputed from the raw tables and a lost
executor costs a task retry, not a rebuild of the lineage.  The fact is
written the same way because five outputs read it.  Each published output
then replaces its target directory as a whole: a job stopped at any point
and started again ends with the same files as one uninterrupted run.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import run_dir, state_dir
from starmart.plans import reports
from starmart.plans.sales_model import (
    DIM_CUSTOMER_SQL,
    DIM_LOCATION_SQL,
    DIM_TIME_SQL,
    FACT_SALES_SQL,
    STAGE_SQL,
    build_stage,
    dim_customer,
    dim_location,
    dim_time,
    fact_sales,
    stage_of,
)
from starmart.sources.catalog import raw_database, register_raw_tables, scan_catalog
from starmart.sources.landing import land_raw_datasets, new_raw_root
from starmart.sources.sinks import count_published_rows, publish_tables, write_csv
from starmart.sources.tables import RAW_SOURCES, read_sales_tables

OUTPUTS = ("stage", "fact_sales", "dim_customer", "dim_location", "dim_time")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder of this run and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def star_schema(stage: DataFrame, scratch: str) -> dict[str, DataFrame]:
    """Stage, fact and dimensions; the fact is materialized under ``scratch``."""
    fact = materialize(fact_sales(stage), posixpath.join(scratch, "fact_sales"))
    return {
        "stage": stage,
        "fact_sales": fact,
        "dim_customer": dim_customer(stage),
        "dim_location": dim_location(stage),
        "dim_time": dim_time(stage),
    }


def check_reports(fact: DataFrame) -> dict[str, DataFrame]:
    """The five check reports over the fact."""
    return {
        "count_invoices": reports.count_invoices(fact),
        "count_items": reports.count_items(fact),
        "count_by_customer": reports.count_by_customer(fact),
        "count_by_region": reports.count_by_region(fact),
        "top_sales_reps": reports.top_sales_reps(fact),
    }


def one_report(checks: dict[str, DataFrame]) -> DataFrame:
    """The five check reports as one table: report, group_value, value.

    group_value is NULL for the two reports that count everything.
    """
    everything = F.lit(None).cast("string")
    parts = {
        "count_invoices": (everything, "invoice_count"),
        "count_items": (everything, "item_count"),
        "count_by_customer": (F.col("customer_key"), "row_count"),
        "count_by_region": (F.col("region_code"), "row_count"),
        "top_sales_reps": (F.col("sales_rep"), "sales_count"),
    }
    return reduce(DataFrame.unionByName, [
        checks[name].select(F.lit(name).alias("report"), group.alias("group_value"),
                            F.col(value).cast("bigint").alias("value"))
        for name, (group, value) in parts.items()
    ])


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per output with its number of rows, as one lazy union."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output"), "row_count"
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_from_tables(tables: dict[str, DataFrame], out_root: str,
                        scratch: str) -> dict[str, DataFrame]:
    """Build, publish and check the star schema from the five raw tables.

    Writes the five outputs under ``out_root/<output>`` and the check reports
    under ``out_root/checks/<report>``; intermediate Parquet goes to
    ``scratch``.  Returns the outputs and reports, read from written files.
    """
    stage = materialize(build_stage(tables), posixpath.join(scratch, "stage"))
    outputs = star_schema(stage, scratch)
    publish_tables(outputs, out_root)
    checks = check_reports(outputs["fact_sales"])
    publish_tables(checks, posixpath.join(out_root, "checks"))
    return {**outputs, **checks}


def publish_star_schema(spark: SparkSession, folder: str, out_root: str,
                        scratch: str) -> dict[str, DataFrame]:
    """The publish over the raw Parquet tables in ``folder``."""
    return publish_from_tables(read_sales_tables(spark, folder), out_root, scratch)


def publish_from_catalog(spark: SparkSession, db: str, out_root: str,
                         scratch: str) -> dict[str, DataFrame]:
    """The publish over the raw tables registered in catalog database ``db``
    (see ``starmart.sources.catalog.register_raw_tables``)."""
    tables = {spec.name: scan_catalog(spark, db, spec.name) for spec in RAW_SOURCES}
    return publish_from_tables(tables, out_root, scratch)


def published_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows of each published output, counted in its CSV file."""
    return reduce(DataFrame.unionByName, [
        count_published_rows(spark, posixpath.join(out_root, name)).select(F.lit(name).alias("output"), "row_count")
        for name in OUTPUTS
    ])


def run_publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish under this job's folder; one row per output with its row count."""
    outputs = publish_star_schema(
        spark, folder, state_dir(spark, "publish_star_schema", folder),
        state_dir(spark, "publish_star_schema_work", folder)
    )
    return row_counts({name: outputs[name] for name in OUTPUTS})


def run_restart_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the publish into its stable folder, whatever a stopped run left
    there, and count each output's rows from the file now written."""
    out_root = state_dir(spark, "restart_publish", folder)
    publish_star_schema(spark, folder, out_root, state_dir(spark, "restart_publish_work", folder))
    return published_row_counts(spark, out_root)


def publish_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """``table``, computed once into Parquet and exported from there as one ';'
    CSV file under the state folder of job ``name``."""
    spark = table.sparkSession
    written = materialize(table, posixpath.join(state_dir(spark, f"{name}_work", folder), name))
    write_csv(written, posixpath.join(state_dir(spark, name, folder), name))
    return written


def run_build_stage(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(stage_of(spark, folder), folder, "build_stage")


def run_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(fact_sales(stage_of(spark, folder)), folder, "fact_sales")


def run_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(dim_customer(stage_of(spark, folder)), folder, "dim_customer")


def run_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(dim_location(stage_of(spark, folder)), folder, "dim_location")


def run_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(dim_time(stage_of(spark, folder)), folder, "dim_time")


def run_publish_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw tables as text, register them, and publish from the catalog;
    the check reports over the published fact.

    Rows that delimited text cannot hold, with a separator or line break in a
    value, are rejected on landing and so are missing from the outputs.
    """
    raw_root = new_raw_root(spark, folder)
    land_raw_datasets(spark, folder, raw_root)
    db = raw_database(folder)
    register_raw_tables(spark, db, raw_root)
    outputs = publish_from_catalog(spark, db, state_dir(spark, "publish_from_catalog", folder),
                                   run_dir(spark, "publish_from_catalog"))
    return one_report(outputs)


def run_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export dim_location as one CSV file and return the file's lines."""
    target = posixpath.join(state_dir(spark, "export_csv", folder), "dim_location")
    write_csv(dim_location(stage_of(spark, folder)), target)
    return spark.read.text(target, lineSep="\n").withColumnRenamed("value", "line")


_COUNT = "CAST(count(*) AS BIGINT)"
PUBLISHED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, {_COUNT} AS row_count FROM ({sql}) t"
    for name, sql in (
        ("stage", STAGE_SQL),
        ("fact_sales", FACT_SALES_SQL),
        ("dim_customer", DIM_CUSTOMER_SQL),
        ("dim_location", DIM_LOCATION_SQL),
        ("dim_time", DIM_TIME_SQL),
    )
)
