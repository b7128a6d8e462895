"""The raw sales tables: names, positional column lists and a Parquet reader.

Every raw column is a nullable string bound by position.  The column lists
below are the export layouts of the five raw datasets, in file order.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of each raw export, as the files lay the fields out.
ACCOUNT_COLUMNS = (
    "address_number", "business_family", "business_unit", "customer", "customer_key",
    "customer_type", "division", "line_of_business", "phone", "region_code",
    "regional_sales_mgr", "search_type",
)
INVOICE_LINE_COLUMNS = (
    "actual_delivery_date", "customer_key", "date_key", "discount_amount", "invoice_date",
    "invoice_number", "item_class", "item_number", "item", "line_number", "list_price",
    "order_number", "promised_delivery_date", "sales_amount",
    "sales_amount_based_on_list_price", "sales_cost_amount", "sales_margin_amount",
    "sales_price", "sales_quantity", "sales_rep", "u_m",
)
ADDRESS_COLUMNS = (
    "address_number", "city", "country", "customer_address_1", "customer_address_2",
    "customer_address_3", "customer_address_4", "state", "zip_code",
)
DIVISION_COLUMNS = ("division", "division_name")
REGION_COLUMNS = ("region_code", "region_name")


@dataclass(frozen=True)
class SourceSpec:
    """One raw dataset: table name, positional columns, field separator, comment."""

    name: str
    columns: tuple[str, ...]
    sep: str
    comment: str = ""

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


ACCOUNTS = SourceSpec("accounts", ACCOUNT_COLUMNS, ",", "Customer master")
INVOICE_LINES = SourceSpec("invoice_lines", INVOICE_LINE_COLUMNS, ";", "Exported sales lines")
ACCOUNT_ADDRESSES = SourceSpec("account_addresses", ADDRESS_COLUMNS, ",", "Customer addresses")
DIVISIONS = SourceSpec("divisions", DIVISION_COLUMNS, ",", "Division lookup")
SALES_REGIONS = SourceSpec("sales_regions", REGION_COLUMNS, ";", "Sales region lookup")

RAW_SOURCES = (INVOICE_LINES, ACCOUNTS, ACCOUNT_ADDRESSES, DIVISIONS, SALES_REGIONS)
SOURCES_BY_NAME = {s.name: s for s in RAW_SOURCES}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; raw tables come back in export column order."""
    path = posixpath.join(folder, f"{name}.parquet")
    spec = SOURCES_BY_NAME.get(name)
    if spec is None:
        return spark.read.parquet(path)
    # The raw schema is known (all strings), so no file footer is read to infer it.
    return spark.read.schema(spec.schema).parquet(path)


def read_sales_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five raw tables of the sales model, keyed by table name."""
    return {s.name: read_table(spark, folder, s.name) for s in RAW_SOURCES}
