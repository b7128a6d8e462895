"""Releases, the refreshed and the keyed star schema, item master and manager handover."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import increments, item_master, keyed_star, manager_handover, sales_model
from starmart.sources.tables import INVOICE_LINES, read_table
from tests.conftest import assert_same_rows, duck, folder, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_keyed_fact_joins_every_dimension(spark, sf):
    source = folder(sf)
    fact = keyed_star.run_keyed_star_schema(spark, source)
    stage = sales_model.stage_of(spark, source)
    plain = fact.select(*sales_model.FACT_COLUMNS).distinct()
    assert rows_of_spark(plain) == rows_of_spark(sales_model.fact_sales(stage))
    tables = keyed_star.keyed_star_schema(stage)
    columns = [c for _, own in keyed_star.DIMENSIONS.values() for c in own]
    joined = fact.select(*[key for key, _ in keyed_star.DIMENSIONS.values()], F.col("item").alias("item"))
    for name, (key, own) in keyed_star.DIMENSIONS.items():
        joined = joined.join(tables[name].select(key, *[F.col(c).alias(f"{name}.{c}") for c in own]), key)
    assert joined.count() == fact.count()
    wide = {tuple(r) for r in stage.select(*columns).collect()}
    assert {tuple(r)[4:] for r in joined.collect()} == wide


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_item_master_matches_sql(spark, sf):
    assert_same_rows(item_master.run_item_master(spark, folder(sf)), duck(folder(sf)), item_master.ITEM_MASTER_SQL)


def test_item_attributes_are_chosen_separately(spark):
    rows = [("7", "Nut", "B", "1", "02/01/2018", "5.00"), ("7", "nut", "A", "null", "02/01/2018", "4.5"),
            ("7", " Nut ", None, "3", "03/01/2018", "x"), ("7", "", "", "2", "01/02/2017", "9"),
            (" 7", "nut", "null", "", "32/01/2019", "1"), ("0", "none", "A", "1", "01/01/2018", "1"),
            ("", "none", "A", "1", "01/01/2018", "1"), (None, "none", "A", "1", "01/01/2018", "1"),
            ("8", None, " ", "0", None, None)]
    names = ("item_number", "item", "item_class", "u_m", "date_key", "list_price")
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))
    got = {tuple(r) for r in item_master.item_master(lines).collect()}
    assert got == {("7", "Nut", "A", "1", Decimal("4.50"), 5), ("8", None, None, None, None, 1)}


def _handover(lines, versions):
    """Pairs of managers, line by line."""
    out = Counter()
    net = Counter()
    for key, day, amount in lines:
        own = [v for v in versions if v[0] == key and key is not None]
        if not own or day is None:
            continue
        then = {m for _, m, start, end, _ in own
                if (start is None or start.date() <= day) and (end is None or end.date() > day)}
        now = {m for _, m, _, _, current in own if current}
        for pair in {(a, b) for a in then or {None} for b in now or {None}}:
            out[pair] += 1
            net[pair] += amount or 0
    return {(*pair, n, Decimal(net[pair])) for pair, n in out.items()}


def test_lines_follow_the_versions_of_their_day(spark):
    t = dt.datetime
    versions = [("1", "Ann", None, t(2018, 5, 1, 9), False), ("1", "Bo", t(2018, 5, 1, 9), t(2018, 5, 1, 18), False),
                ("1", None, t(2018, 5, 1, 18), t(2018, 7, 1), False), ("1", "Cy", t(2018, 8, 1), None, True),
                ("2", "Ann", None, None, True), ("2", " Ann ", None, None, True), ("2", "Bo", None, None, True),
                ("3", "null", None, t(2018, 1, 1), False), (None, "Di", None, None, True)]
    days = ["30/04/2018", "01/05/2018", "02/05/2018", "01/07/2018", "01/08/2018", "31/02/2018", None]
    lines = [(k, d, a) for k in ("1", "2", "3", "4", " 1", None) for d in days for a in ("1.25", "x", None)] * 2
    history = spark.createDataFrame(versions, "customer_key string, regional_sales_mgr string, "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    raw = spark.createDataFrame(lines, "customer_key string, date_key string, sales_amount string")
    parsed = {d: t.strptime(d, "%d/%m/%Y").date() if d and d != "31/02/2018" else None for d in days}
    names = {"null": "Não informado", " Ann ": "Ann"}
    want = _handover([(k, parsed[d], Decimal("1.25") if a == "1.25" else 0) for k, d, a in lines],
                     [(k, names.get(m, m), *rest) for k, m, *rest in versions])
    assert {tuple(r) for r in manager_handover.manager_handover_impact(raw, history).collect()} == want


def test_handover_keeps_every_known_line(spark):
    source = folder("sf0.001")
    got = manager_handover.run_manager_handover_impact(spark, source).collect()
    history = increments.run_customer_history_scd2(spark, source)
    typed = sales_model.parse_dmy(F.trim("date_key")).alias("day")
    lines = read_table(spark, source, "invoice_lines").select(INVOICE_LINES.columns[1], typed).where("day IS NOT NULL")
    known = lines.join(history.select("customer_key").distinct(), "customer_key", "left_semi").count()
    assert sum(r.lines for r in got) >= known > 0 and len(got) == len({r[:2] for r in got})
