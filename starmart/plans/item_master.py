"""One trusted row per item, distilled from many inconsistent invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleaning import NOT_PROVIDED, clean_value
from starmart.functions.dates import parse_dmy
from starmart.functions.parsing import parse_comma_amount
from starmart.plans.sales_model import STAGE_POLICIES, _sql_amount, _sql_clean, _sql_dmy
from starmart.sources.tables import read_table

# Attributes chosen by majority, with the default that cleaning gives a missing value.
ATTRIBUTES = {"item": NOT_PROVIDED, "item_class": NOT_PROVIDED, "u_m": "0"}


def item_master(invoice_lines: DataFrame) -> DataFrame:
    """Per item number: its description, class, unit, price and number of lines.

    Every attribute is the value on most of the item's lines, on its own; ties go to the
    smallest value, and missing values do not count.  The price is that of the latest order
    date with a readable price, again the one on most lines there, then the lowest.  Values
    are counted before an item's are compared, so an item on very many lines is a few rows.
    """
    def cleaned(name: str) -> Column:
        return clean_value(name, STAGE_POLICIES[name])

    def fact(attribute: str, value: Column, day: Column, price: Column) -> Column:
        return F.struct(F.lit(attribute).alias("attribute"), value.alias("value"), day.alias("day"), price.alias("price"))

    day, price = parse_dmy(cleaned("date_key")), parse_comma_amount(cleaned("list_price"))
    none = [F.lit(None).cast(kind) for kind in ("string", "date", "decimal(18,2)")]
    facts = [fact(a, F.nullif(cleaned(a), F.lit(default)), *none[1:]) for a, default in ATTRIBUTES.items()]
    facts.append(fact("list_price", none[0], F.when(price.isNotNull(), day), F.when(day.isNotNull(), price)))
    counted = (
        invoice_lines.select(cleaned("item_number").alias("item_number"), F.explode(F.array(*facts)).alias("fact"))
        .where("item_number <> '0'").groupBy("item_number", "fact").agg(F.count(F.lit(1)).alias("n"))
        .select("item_number", "fact.*", "n")
    )
    most = F.struct((-F.col("n")).alias("n"), "value")
    latest = F.struct((-F.unix_date("day")).alias("day"), (-F.col("n")).alias("n"), "price")
    return counted.groupBy("item_number").agg(
        *(F.min(F.when((F.col("attribute") == a) & F.col("value").isNotNull(), most))["value"].alias(a)
          for a in ATTRIBUTES),
        F.min(F.when(F.col("price").isNotNull(), latest))["price"].alias("list_price"),
        F.sum(F.when(F.col("attribute") == "item", F.col("n"))).alias("lines"),
    )


def run_item_master(spark: SparkSession, folder: str) -> DataFrame:
    return item_master(read_table(spark, folder, "invoice_lines"))


def _sql_majority(attribute: str, default: str) -> str:
    return f"""(SELECT {attribute} FROM (
        SELECT {attribute}, count(*) AS n FROM cleaned c
        WHERE c.item_number = i.item_number AND {attribute} <> '{default}' GROUP BY ALL
    ) ORDER BY n DESC, {attribute} LIMIT 1)"""


ITEM_MASTER_SQL = f"""
WITH cleaned AS (
    SELECT {', '.join(f"{_sql_clean(c, STAGE_POLICIES[c])} AS {c}" for c in (
        'item_number', 'item', 'item_class', 'u_m', 'list_price', 'date_key'))}
    FROM invoice_lines
),
priced AS (
    SELECT item_number, {_sql_dmy('date_key')} AS day, {_sql_amount('list_price')} AS price FROM cleaned
),
latest AS (
    SELECT item_number, day, price, count(*) AS n FROM priced
    WHERE day IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT item_number, {', '.join(f'{_sql_majority(a, d)} AS {a}' for a, d in ATTRIBUTES.items())},
    (SELECT price FROM latest l WHERE l.item_number = i.item_number
     ORDER BY day DESC, n DESC, price LIMIT 1) AS list_price,
    count(*) AS lines
FROM cleaned i WHERE item_number <> '0' GROUP BY item_number
"""
