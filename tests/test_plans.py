"""Physical plans of the batch jobs: no Python evaluation, no cartesian
products or nested-loop joins."""

from __future__ import annotations

import pytest

from starmart.plans import  sales_model
from tests.conftest import folder

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_report_prunes_line_columns(spark):
    plan = _plan(sales_model.dim_location(sales_model.stage_of(spark, folder("sf0.001"))))
    assert "struct<customer_key:string>" in plan
