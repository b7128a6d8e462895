"""Audits against reference SQL; sketches against exact answers within their bounds."""

from __future__ import annotations

import hashlib
import math

import pytest

from starmart.plans import audits, audits_sql, sketches, sketches_sql
from tests.conftest import assert_same_rows, duck, folder

AUDITS = [
    "orphan_sales_audit", "lookup_miss_audit", "duplicate_key_audit",
    "validate_invoice_lines", "exact_duplicate_invoice_lines", "price_consistency_check",
    "stage_column_profile", "row_flow_reconciliation", "orphan_key_recovery",
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", AUDITS)
def test_audit_matches_reference_sql(spark, sf, name):
    path = folder(sf)
    job = getattr(audits, f"run_{name}")
    assert_same_rows(job(spark, path), duck(path), getattr(audits_sql, f"{name.upper()}_SQL"))


def test_validation_split_is_a_partition(spark):
    from starmart.sources.tables import read_table

    lines = read_table(spark, folder("odd"), "invoice_lines")
    good, bad = audits.validate_invoice_lines(lines)
    assert good.count() + bad.count() == lines.count()
    assert good.exceptAll(lines).count() == 0


def test_dimension_row_keys_are_sha256_of_the_row(spark):
    rows = audits.run_dimension_row_keys(spark, folder("odd")).collect()
    assert len({r.location_key for r in rows}) == len(rows)
    for r in rows:
        text = "\u001f".join("\u0000" if v is None else v for v in list(r)[:5])
        assert r.location_key == hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sketch_estimates_within_bounds(spark, sf):
    path = folder(sf)
    con = duck(path)
    exact = con.sql(sketches_sql.EXACT_DISTINCT_INVOICES_SQL).fetchall()[0][0]
    est = sketches.run_approx_distinct_invoices(spark, path).first()[0]
    assert abs(est - exact) <= 0.02 * exact

    exact_months = {(y, m): n for y, m, n in
                    con.sql(sketches_sql.EXACT_MONTHLY_DISTINCT_CUSTOMERS_SQL).fetchall()}
    got = {(r.year, r.month): r.customers_estimate
           for r in sketches.run_approx_monthly_distinct_customers(spark, path).collect()}
    assert set(got) == set(exact_months)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact_months.items())

    values = sorted(v for (v,) in con.sql(sketches_sql.NET_AMOUNTS_SQL).fetchall())
    n = len(values)
    for r in sketches.run_approx_sales_amount_quantiles(spark, path).collect():
        below = sum(1 for v in values if v <= r.value)
        above = sum(1 for v in values if v >= r.value)
        assert below >= (r.q - 0.01) * n and above >= (1 - r.q - 0.01) * n

    counts = dict(con.sql(sketches_sql.ITEM_LINE_COUNTS_SQL).fetchall())
    total = sum(counts.values())
    reported = {r.item_number: r.est_lines
                for r in sketches.run_approx_heavy_hitter_items(spark, path).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * total} <= set(reported)
    assert all(counts[i] >= 0.005 * total and abs(e - counts[i]) <= 0.005 * total
               for i, e in reported.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf):
    path = folder(sf)
    a = sketches.run_stratified_fact_sample(spark, path).collect()
    b = sketches.run_stratified_fact_sample(spark, path).repartition(3).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert len(set(a)) == len(a)
    kept = {}
    for r in a:
        kept[r.region_code] = kept.get(r.region_code, 0) + 1
    for region, n in duck(path).sql(sketches_sql.FACT_REGION_SIZES_SQL).fetchall():
        k = kept.get(region, 0)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
