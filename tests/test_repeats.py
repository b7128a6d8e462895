"""Repeated rows are found by their hashes, and only they are grouped as a whole."""

from __future__ import annotations

from collections import Counter

from starmart.operators.repeats import distinct_rows, single_and_others
from starmart.plans.audits import exact_duplicate_invoice_lines
from starmart.plans.keyed_star import keyed_star_schema
from starmart.plans.sales_model import STAGE_COLUMNS
from starmart.sources.tables import INVOICE_LINES


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_rows_are_among_the_others(spark):
    rows = [("a", None), ("a", None), (None, None), (None, None), (None, None), ("b", ""), ("b", None), ("", "b")]
    df = spark.createDataFrame(rows, "`x.y` string, z string").repartition(3)
    for limit in (10, 0):
        single, others = ([tuple(r) for r in part.collect()] for part in single_and_others(df, limit))
        assert Counter(single + others) == Counter(rows)
        assert not any(Counter(rows)[r] > 1 for r in single) and bool(single) == (limit > 0)
    assert Counter(tuple(r) for r in distinct_rows(df).collect()) == Counter(set(rows))


def test_single_invoice_lines_are_not_grouped_as_a_whole(spark):
    width = len(INVOICE_LINES.columns)
    rows = [tuple(f"{k}" for _ in range(width)) for k in range(50)] + [("7",) * width] * 2 + [(None,) * width] * 2
    found = exact_duplicate_invoice_lines(spark.createDataFrame(rows, INVOICE_LINES.schema))
    assert Counter(tuple(r) for r in found.collect()) == Counter([("7",) * width + (3,), (None,) * width + (2,)])
    assert "LeftSemi" in _plan(found)


def test_single_rows_of_the_keyed_fact_are_not_grouped_as_a_whole(spark):
    rows = [(f"{k}",) * len(STAGE_COLUMNS) for k in (1, 2, 2, 3)]
    fact = keyed_star_schema(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STAGE_COLUMNS)))["fact_sales"]
    assert sorted(r.order_number for r in fact.collect()) == ["1", "2", "3"]
    assert "LeftAnti" in _plan(fact)
