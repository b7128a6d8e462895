"""The sales model: stage, fact table and dimensions.

The stage joins accounts to their invoice lines (inner, so orphan lines and
customers without sales drop out), looks up division, region and address
(left joins keeping the lookup's key), cleans all 42 columns by policy and
adds the invoice date's calendar parts.  The fact and the three dimensions
are distinct projections of the stage.

Plan shape.  All three lookup keys belong to accounts, so the lookups are
joined to accounts first, where the data is small, and the accounts' own
columns are cleaned there once per account rather than once per line.  The
one large join, invoice lines to enriched accounts, then runs once; keys that
hold a large share of the lines are salted so no task receives a whole hot
customer.  Join keys stay raw until their join is done.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.cleaning import Policy, clean_value
from starmart.functions.dates import date_parts, month_to_quarter, parse_dmy
from starmart.functions.parsing import parse_comma_amount, parse_int
from starmart.operators.extract import extract
from starmart.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    JoinSpec,
    denormalize,
    estimated_bytes,
    find_hot_keys,
    salted_join,
)
from starmart.sources.tables import (
    ACCOUNT_COLUMNS,
    INVOICE_LINE_COLUMNS,
    read_sales_tables,
)

N, X = Policy.NUMERIC, Policy.TEXT

# The 42 cleaned stage columns in stage order, with the table each comes from
# and its cleaning policy.
STAGE_SOURCE_COLUMNS = (
    ("business_family", "accounts", X),
    ("business_unit", "accounts", N),
    ("customer", "accounts", X),
    ("customer_key", "accounts", N),
    ("customer_type", "accounts", X),
    ("line_of_business", "accounts", X),
    ("phone", "accounts", X),
    ("regional_sales_mgr", "accounts", X),
    ("search_type", "accounts", X),
    ("actual_delivery_date", "invoice_lines", X),
    ("date_key", "invoice_lines", X),
    ("discount_amount", "invoice_lines", N),
    ("invoice_date", "invoice_lines", X),
    ("invoice_number", "invoice_lines", N),
    ("item_class", "invoice_lines", X),
    ("item_number", "invoice_lines", N),
    ("item", "invoice_lines", X),
    ("line_number", "invoice_lines", N),
    ("list_price", "invoice_lines", N),
    ("order_number", "invoice_lines", N),
    ("promised_delivery_date", "invoice_lines", X),
    ("sales_amount", "invoice_lines", N),
    ("sales_amount_based_on_list_price", "invoice_lines", N),
    ("sales_cost_amount", "invoice_lines", N),
    ("sales_margin_amount", "invoice_lines", N),
    ("sales_price", "invoice_lines", N),
    ("sales_quantity", "invoice_lines", N),
    ("sales_rep", "invoice_lines", X),
    ("u_m", "invoice_lines", N),
    ("division", "divisions", N),
    ("division_name", "divisions", X),
    ("region_code", "sales_regions", N),
    ("region_name", "sales_regions", X),
    ("address_number", "account_addresses", N),
    ("city", "account_addresses", X),
    ("country", "account_addresses", X),
    ("customer_address_1", "account_addresses", X),
    ("customer_address_2", "account_addresses", X),
    ("customer_address_3", "account_addresses", X),
    ("customer_address_4", "account_addresses", X),
    ("state", "account_addresses", X),
    ("zip_code", "account_addresses", X),
)
STAGE_POLICIES: dict[str, Policy] = {c: p for c, _, p in STAGE_SOURCE_COLUMNS}
DERIVED_COLUMNS = ("invoice_year", "invoice_month", "invoice_day", "quarter")
STAGE_COLUMNS = tuple(c for c, _, _ in STAGE_SOURCE_COLUMNS) + DERIVED_COLUMNS
NUMERIC_COLUMNS = tuple(c for c, _, p in STAGE_SOURCE_COLUMNS if p is N)
TEXT_COLUMNS = tuple(c for c, _, p in STAGE_SOURCE_COLUMNS if p is X)

FACT_COLUMNS = (
    "order_number", "invoice_number", "customer_key", "sales_rep", "item_number", "item",
    "item_class", "line_number", "list_price", "date_key", "promised_delivery_date",
    "actual_delivery_date", "region_code", "sales_quantity", "sales_price",
    "discount_amount", "sales_amount", "sales_amount_based_on_list_price",
    "sales_cost_amount",
)
DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer", "customer_type", "phone", "address_number",
    "customer_address_1", "customer_address_2", "customer_address_3",
    "customer_address_4", "division", "division_name", "line_of_business",
    "business_family", "business_unit", "regional_sales_mgr", "search_type", "zip_code",
)
DIM_LOCATION_COLUMNS = ("city", "country", "state", "region_code", "region_name")
DIM_TIME_COLUMNS = (
    "date_key", "invoice_date", "invoice_day", "invoice_month", "invoice_year", "quarter",
)

JOIN_KEY = "customer_key"


def _cleaned(names, keep_raw=()) -> list:
    return [
        F.col(c) if c in keep_raw else clean_value(c, STAGE_POLICIES[c]).alias(c) for c in names
    ]


def enrich_accounts(
    accounts: DataFrame,
    divisions: DataFrame,
    sales_regions: DataFrame,
    account_addresses: DataFrame,
    broadcast: bool = True,
) -> DataFrame:
    """Accounts with division, region and address looked up, all cleaned but
    ``customer_key``, which stays raw for the join to invoice lines.

    Each lookup is broadcast only when the optimizer's size estimate (file
    sizes) is within the broadcast limit; addresses grow with accounts, so
    beyond that limit they are joined by sort-merge.
    """
    acc = denormalize(accounts.select(*ACCOUNT_COLUMNS), [
        JoinSpec(divisions.select("division", "division_name"), "division", broadcast=broadcast),
        JoinSpec(sales_regions.select("region_code", "region_name"), "region_code",
                 broadcast=broadcast),
        JoinSpec(account_addresses, "address_number", broadcast=broadcast),
    ])
    account_side = [c for c, src, _ in STAGE_SOURCE_COLUMNS if src != "invoice_lines"]
    return acc.select(*_cleaned(account_side, keep_raw=(JOIN_KEY,)))


def add_calendar_parts(stage: DataFrame) -> DataFrame:
    """Add invoice_year, invoice_month, invoice_day and quarter from the cleaned
    ``invoice_date``, split on '/' and never parsed."""
    with_parts = date_parts(stage, "invoice_date", "invoice")
    return with_parts.withColumn("quarter", month_to_quarter("invoice_month"))


def join_lines_to_accounts(lines: DataFrame, accounts: DataFrame,
                           small_accounts: bool = False) -> DataFrame:
    """Inner join of invoice lines to accounts on the raw ``customer_key``.

    Orphan lines and accounts without lines drop out; repeated keys on either
    side multiply rows.  The lines' key column is kept.  Accounts known to be
    small are broadcast, so that lines stay where they are read; otherwise keys
    holding a large share of the lines are split over several tasks.
    """
    if not small_accounts:
        return salted_join(lines, accounts, JOIN_KEY, find_hot_keys(lines, JOIN_KEY), "inner")
    acc = F.broadcast(accounts.withColumnRenamed(JOIN_KEY, "__account_key"))
    return lines.join(acc, lines[JOIN_KEY] == acc["__account_key"], "inner").drop(
        "__account_key")


def build_stage_from(
    accounts: DataFrame,
    invoice_lines: DataFrame,
    divisions: DataFrame,
    sales_regions: DataFrame,
    account_addresses: DataFrame,
    extra_line_columns: tuple[str, ...] = (),
    salt_hot_keys: bool | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """The 46-column stage (plus ``extra_line_columns`` carried from the lines).

    Accounts join their lines on the raw ``customer_key``; repeated keys on
    either side multiply rows and nothing is deduplicated.  Accounts are
    broadcast when all they are made from is small, and otherwise joined with
    hot keys salted; ``salt_hot_keys`` forces the one (False) or the other (True).
    """
    enriched = enrich_accounts(
        accounts, divisions, sales_regions, account_addresses, broadcast
    )
    if salt_hot_keys is None:
        # The optimizer multiplies the sizes of joined tables, so they are summed here.
        parts = (accounts, divisions, sales_regions, account_addresses)
        salt_hot_keys = not broadcast or sum(map(estimated_bytes, parts)) > DEFAULT_BROADCAST_BYTES
    lines = invoice_lines.select(*INVOICE_LINE_COLUMNS, *extra_line_columns)
    joined = join_lines_to_accounts(lines, enriched, small_accounts=not salt_hot_keys)
    line_side = [c for c, src, _ in STAGE_SOURCE_COLUMNS
                 if src == "invoice_lines" and c != JOIN_KEY]
    joined = joined.withColumns({c: clean_value(c, STAGE_POLICIES[c]) for c in line_side})
    joined = joined.withColumn(JOIN_KEY, clean_value(JOIN_KEY, STAGE_POLICIES[JOIN_KEY]))
    stage = add_calendar_parts(joined)
    return stage.select(*STAGE_COLUMNS, *extra_line_columns)


def build_stage(tables: Mapping[str, DataFrame], **options) -> DataFrame:
    """The stage from a mapping of the five raw tables by name."""
    return build_stage_from(
        tables["accounts"],
        tables["invoice_lines"],
        tables["divisions"],
        tables["sales_regions"],
        tables["account_addresses"],
        **options,
    )


def fact_sales(stage: DataFrame) -> DataFrame:
    """Distinct sales rows: identifiers, item, dates and measures (19 columns)."""
    return extract(stage, FACT_COLUMNS)


def dim_customer(stage: DataFrame) -> DataFrame:
    """Distinct customers with address lines and division (17 columns)."""
    return extract(stage, DIM_CUSTOMER_COLUMNS)


def dim_location(stage: DataFrame) -> DataFrame:
    """Distinct city, country, state, region code and name."""
    return extract(stage, DIM_LOCATION_COLUMNS)


def dim_time(stage: DataFrame) -> DataFrame:
    """Distinct observed (date_key, invoice_date) pairs with calendar parts."""
    return extract(stage, DIM_TIME_COLUMNS)


TYPED_FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "order_number", "invoice_number", "line_number", "customer_key", "sales_rep",
        "item_number", "item_class", "region_code")]
    + [T.StructField(c, T.DateType()) for c in ("order_date", "promised_date", "actual_date")]
    + [T.StructField("quantity", T.IntegerType())]
    + [T.StructField(c, T.DecimalType(18, 2)) for c in (
        "list_price", "sales_price", "discount", "net_amount", "gross_amount", "cost_amount")]
)


def typed_fact(fact: DataFrame) -> DataFrame:
    """Fact rows with dates, quantity and amounts parsed; unparseable text is NULL.

    Dates must be dd/MM/yyyy naming a real day; amounts are the published
    decimal-comma text; the filled ``'0'`` parses as 0.
    """
    return fact.select(
        "order_number", "invoice_number", "line_number", "customer_key", "sales_rep",
        "item_number", "item_class", "region_code",
        parse_dmy("date_key").alias("order_date"),
        parse_dmy("promised_delivery_date").alias("promised_date"),
        parse_dmy("actual_delivery_date").alias("actual_date"),
        parse_int("sales_quantity").alias("quantity"),
        parse_comma_amount("list_price").alias("list_price"),
        parse_comma_amount("sales_price").alias("sales_price"),
        parse_comma_amount("discount_amount").alias("discount"),
        parse_comma_amount("sales_amount").alias("net_amount"),
        parse_comma_amount("sales_amount_based_on_list_price").alias("gross_amount"),
        parse_comma_amount("sales_cost_amount").alias("cost_amount"),
    )


# Jobs over a folder of raw tables -------------------------------------------------


def stage_of(spark: SparkSession, folder: str) -> DataFrame:
    """The stage built from the raw tables in ``folder``."""
    return build_stage(read_sales_tables(spark, folder))


def fact_of(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table built from the raw tables in ``folder``."""
    return fact_sales(stage_of(spark, folder))


def typed_fact_of(spark: SparkSession, folder: str) -> DataFrame:
    """The typed fact built from the raw tables in ``folder``."""
    return typed_fact(fact_of(spark, folder))


def run_typed_fact_view(spark: SparkSession, folder: str) -> DataFrame:
    return typed_fact_of(spark, folder)


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; tests compare the Spark jobs with it.  DuckDB's plain trim also strips
# no-break spaces, so the SQL trims ' ' explicitly; string_split is 1-based.

_SQL_ALIAS = {
    "accounts": "a",
    "invoice_lines": "l",
    "divisions": "d",
    "sales_regions": "r",
    "account_addresses": "ad",
}


def _sql_clean(expr: str, policy: Policy) -> str:
    t = f"trim({expr}, ' ')"
    if policy is Policy.NUMERIC:
        return f"replace(CASE WHEN {t} IN ('', 'null') THEN '0' ELSE {t} END, '.', ',')"
    return f"CASE WHEN {t} IN ('', 'null') THEN 'Não informado' ELSE {t} END"


_STAGE_SELECT = ",\n  ".join(
    f"{_sql_clean(_SQL_ALIAS[src] + '.' + c, p)} AS {c}" for c, src, p in STAGE_SOURCE_COLUMNS
)

def stage_sql(lines_table: str = "invoice_lines", extra_line_columns=(), accounts: str = "accounts",
              addresses: str = "account_addresses") -> str:
    """Reference SQL of the stage over the named tables, carrying extra line columns."""
    extra = "".join(f", l.{c}" for c in extra_line_columns)
    extra_out = "".join(f", {c}" for c in extra_line_columns)
    return f"""
SELECT * EXCLUDE ({', '.join(c for c in ("__x",) + tuple(extra_line_columns))}),
  string_split(invoice_date, '/')[3] AS invoice_year,
  string_split(invoice_date, '/')[2] AS invoice_month,
  string_split(invoice_date, '/')[1] AS invoice_day,
  CASE WHEN string_split(invoice_date, '/')[2] IN ('01','02','03') THEN '1'
       WHEN string_split(invoice_date, '/')[2] IN ('04','05','06') THEN '2'
       WHEN string_split(invoice_date, '/')[2] IN ('07','08','09') THEN '3'
       WHEN string_split(invoice_date, '/')[2] IN ('10','11','12') THEN '4'
       ELSE 'Unknown' END AS quarter{extra_out}
FROM (
SELECT
  {_STAGE_SELECT}, NULL AS __x{extra}
FROM {accounts} a
JOIN {lines_table} l ON a.customer_key = l.customer_key
LEFT JOIN divisions d ON a.division = d.division
LEFT JOIN sales_regions r ON a.region_code = r.region_code
LEFT JOIN {addresses} ad ON a.address_number = ad.address_number
) s
"""


STAGE_SQL = stage_sql()

FACT_SALES_SQL = f"SELECT DISTINCT {', '.join(FACT_COLUMNS)} FROM ({STAGE_SQL}) stage"
DIM_CUSTOMER_SQL = f"SELECT DISTINCT {', '.join(DIM_CUSTOMER_COLUMNS)} FROM ({STAGE_SQL}) stage"
DIM_LOCATION_SQL = f"SELECT DISTINCT {', '.join(DIM_LOCATION_COLUMNS)} FROM ({STAGE_SQL}) stage"
DIM_TIME_SQL = f"SELECT DISTINCT {', '.join(DIM_TIME_COLUMNS)} FROM ({STAGE_SQL}) stage"


def _sql_dmy(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"
    )


def _sql_amount(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(,[0-9]{{1,2}})?') "
        f"THEN TRY_CAST(replace({expr}, ',', '.') AS DECIMAL(18,2)) END"
    )


TYPED_FACT_SQL = f"""
SELECT order_number, invoice_number, line_number, customer_key, sales_rep, item_number,
  item_class, region_code,
  {_sql_dmy('date_key')} AS order_date,
  {_sql_dmy('promised_delivery_date')} AS promised_date,
  {_sql_dmy('actual_delivery_date')} AS actual_date,
  CASE WHEN regexp_full_match(sales_quantity, '-?[0-9]+')
       THEN TRY_CAST(sales_quantity AS INTEGER) END AS quantity,
  {_sql_amount('list_price')} AS list_price,
  {_sql_amount('sales_price')} AS sales_price,
  {_sql_amount('discount_amount')} AS discount,
  {_sql_amount('sales_amount')} AS net_amount,
  {_sql_amount('sales_amount_based_on_list_price')} AS gross_amount,
  {_sql_amount('sales_cost_amount')} AS cost_amount
FROM ({FACT_SALES_SQL}) fact
"""
