"""Jobs over landed deliveries: against reference SQL, rerun and restart."""

from __future__ import annotations

import shutil

import pytest

from starmart.plans import increments, landed_sql, quarantine
from starmart.sources import landed
from starmart.sources.tables import ACCOUNT_ADDRESSES
from starmart.streaming import landed_streams, landed_streams_sql
from tests.conftest import assert_same_rows, duck, folder, rows_of_spark

CASES = [
    (landed.run_scan_delimited_lines, landed_sql.SCAN_DELIMITED_LINES_SQL),
    (quarantine.run_quarantine_malformed_lines, quarantine.QUARANTINE_MALFORMED_LINES_SQL),
    (increments.run_incremental_stage_load, landed_sql.INCREMENTAL_STAGE_LOAD_SQL),
    (increments.run_merge_fact_increment, landed_sql.MERGE_FACT_INCREMENT_SQL),
    (increments.run_upsert_account_master, landed_sql.UPSERT_ACCOUNT_MASTER_SQL),
    (increments.run_upsert_address_master, landed_sql.UPSERT_ADDRESS_MASTER_SQL),
    (landed_streams.run_stream_stage_from_drops, landed_streams_sql.STREAM_STAGE_FROM_DROPS_SQL),
    (landed_streams.run_stream_daily_landing_volume,
     landed_streams_sql.STREAM_DAILY_LANDING_VOLUME_SQL),
    (landed_streams.run_stream_late_line_monitor, landed_streams_sql.STREAM_LATE_LINE_MONITOR_SQL),
    (landed_streams.run_stream_dedupe_lines, landed_streams_sql.STREAM_DEDUPE_LINES_SQL),
    (landed_streams.run_stream_sales_rep_counts, landed_streams_sql.STREAM_SALES_REP_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_and_rerun_changes_nothing(spark, sf, job, sql):
    path = folder(sf)
    con = duck(path)
    assert_same_rows(job(spark, path), con, sql)
    assert_same_rows(job(spark, path), con, sql)


def _replay_history(base_rows, lines):
    """Apply account lines one by one, as the history rule states."""
    versions = [list(r) + [None, None] for r in sorted(set(base_rows), key=repr)]
    for *values, stamp in lines:
        key = values[4]
        if key is None:
            versions.append(list(values) + [stamp, None])
            continue
        current = [v for v in versions if v[4] == key and v[13] is None]
        if any(tuple(v[:12]) == tuple(values) for v in current):
            continue
        for v in current:
            v[13] = stamp
        versions.append(list(values) + [stamp, None])
    return sorted((tuple(v) + (v[13] is None,) for v in versions), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_account_history_matches_sequential_replay(spark, sf):
    from starmart.sources.tables import ACCOUNTS

    path = folder(sf)
    con = duck(path)
    cols = ", ".join(ACCOUNTS.columns)
    base = con.sql(f"SELECT {cols} FROM accounts").fetchall()
    lines = con.sql(
        f"SELECT {cols}, landed_at FROM ({landed_sql.parsed_sql(ACCOUNTS, exact=True)}) p "
        "ORDER BY landed_at, drop_id, line_no"
    ).fetchall()
    want = _replay_history(base, lines)
    got = sorted((tuple(r) for r in increments.run_customer_history_scd2(spark, path).collect()),
                 key=repr)
    assert got == want
    again = sorted((tuple(r) for r in increments.run_customer_history_scd2(spark, path).collect()),
                   key=repr)
    assert again == want


def test_stopped_first_fact_write_is_completed(spark, tmp_path):
    path, root = folder("sf0.001"), str(tmp_path)
    whole = rows_of_spark(increments.merge_fact_increment(spark, path, root))
    # As left by a stop while the months of the first batch were moved into place.
    months = sorted((tmp_path / "fact" / "batch=0").iterdir())
    for month in months[::2]:
        shutil.rmtree(month)
    for name in ("fact_begun", ".fact_begun.crc"):
        (tmp_path / name).unlink(missing_ok=True)
    assert rows_of_spark(increments.merge_fact_increment(spark, path, root)) == whole


def _delivery(spark, number, lines):
    """A made-up delivery of addresses."""
    landed_at = f"2020-01-{number:02} 08:00:00"
    rows = [(number, "account_addresses", f"file {number}", k, line) for k, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "drop_id bigint, dataset string, file_name string, line_no bigint, line string"
                                 ).selectExpr("*", f"TIMESTAMP_NTZ'{landed_at}' AS landed_at")


def test_update_rewrites_only_its_bucket_and_recovers(spark, tmp_path):
    def master(landed):
        got = increments.upsert_master(spark, str(tmp_path), initial, landed, ACCOUNT_ADDRESSES, "address_number")
        return {r.address_number: r.city for r in got.collect()}

    def line(key, city):
        return f"{key},{city}" + "," * 7

    initial = spark.createDataFrame([(str(k), "old", *[None] * 7) for k in range(500)], ACCOUNT_ADDRESSES.schema)
    want = {str(k): "old" for k in range(500)}
    assert master(_delivery(spark, 1, [])) == want
    landed = _delivery(spark, 2, [line(7, "a"), line(900, "b")])
    want |= {"7": "a", "900": "b"}
    assert master(landed) == want
    landed = landed.unionByName(_delivery(spark, 3, [line(7, "c")]))
    # A stopped run leaves rows without a manifest; they are never read.
    (tmp_path / "buckets" / "v=2" / "bucket=1").mkdir(parents=True)
    want |= {"7": "c"}
    assert master(landed) == master(landed) == want
    assert len(list((tmp_path / "buckets" / "v=3").glob("bucket=*"))) == 1
    assert not (tmp_path / "buckets" / "v=4").exists()
