"""A star schema whose fact joins safely to every dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import state_dir
from starmart.functions.hashing import content_key
from starmart.operators.repeats import distinct_rows
from starmart.plans.sales_model import (
    DIM_CUSTOMER_COLUMNS,
    DIM_LOCATION_COLUMNS,
    DIM_TIME_COLUMNS,
    FACT_COLUMNS,
    stage_of,
)
from starmart.sources.releases import Release

# Key column and columns of each dimension.
DIMENSIONS = {
    "dim_customer": ("customer_row_key", DIM_CUSTOMER_COLUMNS),
    "dim_location": ("location_key", DIM_LOCATION_COLUMNS),
    "dim_time": ("time_key", DIM_TIME_COLUMNS),
}


def keyed_star_schema(stage: DataFrame) -> dict[str, DataFrame]:
    """Fact and dimensions of a stage, linked by keys made from each dimension row's contents.

    The keys come from the stage row itself, so no join is needed to find them.
    """
    keys = [content_key(columns).alias(key) for key, columns in DIMENSIONS.values()]
    dimensions = {name: stage.select(*columns).distinct().select(content_key(columns).alias(key), *columns)
                  for name, (key, columns) in DIMENSIONS.items()}
    return {"fact_sales": distinct_rows(stage.select(*FACT_COLUMNS, *keys)), **dimensions}


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys of the fact that do not find exactly one row: dimension, row_key, n_rows."""
    def broken(name: str, key: str) -> DataFrame:
        rows = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        used = tables["fact_sales"].select(key).distinct()
        return (
            used.join(rows, key, "left").where(F.col("n_rows").isNull() | (F.col("n_rows") != 1))
            .select(F.lit(name).alias("dimension"), F.col(key).alias("row_key"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        )

    return reduce(DataFrame.unionByName, [broken(name, key) for name, (key, _) in DIMENSIONS.items()])


def publish_keyed_star_schema(spark: SparkSession, stage: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write fact and dimensions as one release under ``root``, once all references hold."""
    release = Release(spark, root)
    stage = release.write("stage", stage)
    tables = {name: release.write(name, table) for name, table in keyed_star_schema(stage).items()}
    broken = broken_references(tables).first()
    if broken is not None:
        raise ValueError(f"{broken.dimension} has {broken.n_rows} rows for fact key {broken.row_key}")
    release.commit()
    return tables


def run_keyed_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The published fact with its three dimension keys."""
    return publish_keyed_star_schema(
        spark, stage_of(spark, folder), state_dir(spark, "keyed_star_schema", folder))["fact_sales"]
