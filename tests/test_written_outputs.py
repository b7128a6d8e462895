"""What the jobs write next to what they return: exports, quarantines, catalog tables."""

from __future__ import annotations

import posixpath

import pytest

from starmart.context import state_dir
from starmart.plans import audits, pipeline, quarantine, sales_model
from starmart.sources.tables import read_table
from tests.conftest import folder, rows_of_spark

EXPORTS = [
    ("build_stage", pipeline.run_build_stage),
    ("fact_sales", pipeline.run_fact_sales),
    ("dim_customer", pipeline.run_dim_customer),
    ("dim_location", pipeline.run_dim_location),
    ("dim_time", pipeline.run_dim_time),
]


def test_export_returns_the_lines_of_its_file(spark):
    source = folder("sf0.001")
    lines = [r.line for r in pipeline.run_export_csv(spark, source).collect()]
    location = sales_model.dim_location(sales_model.stage_of(spark, source))
    want = [";".join('""' if v in (None, "") else v for v in r) for r in location.collect()]
    assert sorted(lines) == sorted([";".join(location.columns), *want])


def test_every_invoice_line_passes_or_is_quarantined(spark):
    source = folder("odd")
    failing = audits.run_validate_invoice_lines(spark, source)
    root = state_dir(spark, "validate_invoice_lines", source)
    passed = spark.read.parquet(f"{root}/passed")
    lines = read_table(spark, source, "invoice_lines")
    both = rows_of_spark(passed) + rows_of_spark(failing.drop("failures"))
    assert failing.count() and both == rows_of_spark(lines.select(*passed.columns))
    assert rows_of_spark(spark.read.parquet(f"{root}/quarantine")) == rows_of_spark(failing)


def test_good_landed_lines_are_parsed(spark):
    source = folder("odd")
    malformed = quarantine.run_quarantine_malformed_lines(spark, source)
    root = state_dir(spark, "quarantine_malformed_lines", source)
    checked = quarantine.field_count_checks(quarantine.read_landed(spark, source))
    parsed = 0
    for name in quarantine.LANDED_DATASETS:
        rows = spark.read.parquet(f"{root}/parsed/{name}")
        good = checked.where(f"dataset = '{name}' AND field_count = expected")
        assert rows_of_spark(rows.select("drop_id", "line_no")) == rows_of_spark(
            good.select("drop_id", "line_no"))
        parsed += rows.count()
    assert malformed.count() and parsed + malformed.count() == checked.count()


def test_empty_stage_has_a_profile_of_every_column(spark):
    stage = sales_model.stage_of(spark, folder("sf0.001"))
    rows = audits.stage_column_profile(stage.limit(0)).collect()
    assert sorted(r.column_name for r in rows) == sorted(sales_model.STAGE_COLUMNS)
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0)}
