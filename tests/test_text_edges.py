"""Text edge cases of files, small inputs of the miners, and the stage join's plan."""

import datetime as dt

from starmart.plans import mining, sales_model
from starmart.sources.delimited import strip_one_cr
from starmart.sources.tables import read_sales_tables
from tests.conftest import folder


def test_only_one_carriage_return_goes(spark):
    rows = spark.createDataFrame([("x\r\r",), ("x\r",), ("x",)], "line string")
    assert [r[0] for r in rows.select(strip_one_cr(rows.line)).collect()] == ["x\r", "x", "x"]


def test_fewer_baskets_than_the_threshold(spark):
    fact = spark.createDataFrame([("i1", "a"), ("i1", "b"), ("i2", "a")],
                                 "invoice_number string, item_number string")
    assert mining.frequent_itemsets(fact).count() == mining.market_basket_pairs(fact).count() == 0


def test_stage_keeps_lines_where_they_are_read(spark):
    tables = read_sales_tables(spark, folder("sf0.01"))
    stage = sales_model.build_stage(tables)
    assert stage.rdd.getNumPartitions() >= tables["invoice_lines"].rdd.getNumPartitions()
    plan = stage._jdf.queryExecution().executedPlan().toString()
    assert "BuildLeft" not in plan
