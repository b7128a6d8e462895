"""Catalog tables of accounts and addresses kept up to date with what lands."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import state_dir
from starmart.plans.increments import upsert_master
from starmart.sources.catalog import create_namespace, external_table, raw_database, scan_catalog
from starmart.sources.landed import read_landed
from starmart.sources.landing import ingest_raw, new_raw_root
from starmart.sources.tables import ACCOUNT_ADDRESSES, ACCOUNTS, read_table

KEYS = {ACCOUNTS: "customer_key", ACCOUNT_ADDRESSES: "address_number"}


def land_and_register(spark: SparkSession, db: str, tables: dict, raw_root: str) -> dict[str, DataFrame]:
    """Land tables, given by their specs, in a new folder and let their names read it.

    A name moves only after its table is landed whole, so it can always be read.
    """
    create_namespace(spark, db)
    for spec, table in tables.items():
        external_table(spark, db, spec, ingest_raw(table, spec, raw_root))
    return {spec.name: scan_catalog(spark, db, spec.name) for spec in tables}


def refresh_catalog_masters(spark: SparkSession, folder: str, db: str, state: str) -> dict[str, DataFrame]:
    """Apply everything landed to the catalog's accounts and addresses, read and kept by name."""
    raw = {spec: read_table(spark, folder, spec.name) for spec in KEYS}
    registered = land_and_register(spark, db, raw, new_raw_root(spark, folder))
    landed = read_landed(spark, folder)
    masters = {
        spec: upsert_master(spark, posixpath.join(state, spec.name), registered[spec.name], landed, spec, key)
        for spec, key in KEYS.items()
    }
    return land_and_register(spark, db, masters, new_raw_root(spark, folder))


def run_refresh_catalog_masters(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both tables after the refresh: dataset and the fields in column order."""
    tables = refresh_catalog_masters(spark, folder, raw_database(folder),
                                     state_dir(spark, "refresh_catalog_masters", folder))
    return reduce(DataFrame.unionByName, [
        tables[spec.name].select(F.lit(spec.name).alias("dataset"), F.array(*spec.columns).alias("fields"))
        for spec in KEYS
    ])
