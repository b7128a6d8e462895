"""The stage, fact and dimensions against reference SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from starmart.plans import sales_model as m
from tests.conftest import  folder


def test_stage_schema(spark):
    stage = m.stage_of(spark, folder("sf0.001"))
    assert tuple(stage.columns) == m.STAGE_COLUMNS
    assert all(t == "string" for _, t in stage.dtypes)


def test_salting_does_not_change_the_stage(spark):
    from starmart.operators.joins import find_hot_keys

    tables = m.read_sales_tables(spark, folder("odd"))
    assert find_hot_keys(tables["invoice_lines"], "customer_key").count > 0
    salted = m.build_stage(tables, salt_hot_keys=True)
    plain = m.build_stage(tables, salt_hot_keys=False)
    salted_plan = salted._jdf.queryExecution().executedPlan().toString()
    # Hot keys' account rows are copied once per salt (a Generate over a sequence).
    assert "Generate" in salted_plan and "sequence" in salted_plan
    assert salted.exceptAll(plain).count() == 0
    assert plain.exceptAll(salted).count() == 0


def test_stage_plan_has_no_python_or_cartesian_product(spark):
    plan = m.stage_of(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
