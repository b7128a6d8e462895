"""Streaming jobs stopped part-way and restarted from their checkpoints end
with the same rows as one uninterrupted run."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from starmart.streaming import landed_streams
from tests.conftest import assert_same_rows, duck, folder
from starmart.streaming import landed_streams_sql

JOBS = [
    (landed_streams.stream_stage_from_drops, landed_streams_sql.STREAM_STAGE_FROM_DROPS_SQL),
    (landed_streams.stream_daily_landing_volume,
     landed_streams_sql.STREAM_DAILY_LANDING_VOLUME_SQL),
    (landed_streams.stream_dedupe_lines, landed_streams_sql.STREAM_DEDUPE_LINES_SQL),
    (landed_streams.stream_sales_rep_counts, landed_streams_sql.STREAM_SALES_REP_COUNTS_SQL),
    (landed_streams.stream_late_line_monitor, landed_streams_sql.STREAM_LATE_LINE_MONITOR_SQL),
]


def _split_landing(source: str, target: str, parts: int) -> list[str]:
    """Copy the lookup tables and cut landed_lines into files in landing order."""
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != "landed_lines.parquet":
            shutil.copy(os.path.join(source, name), target)
    table = pq.read_table(os.path.join(source, "landed_lines.parquet")).sort_by(
        [("landed_at", "ascending"), ("drop_id", "ascending"), ("line_no", "ascending")])
    drops = []
    for d in table.column("drop_id").to_pylist():
        if d not in drops:
            drops.append(d)
    files = []
    size = -(-len(drops) // parts)
    for i in range(parts):
        chunk = set(drops[i * size:(i + 1) * size])
        if not chunk:
            continue
        mask = [d in chunk for d in table.column("drop_id").to_pylist()]
        path = os.path.join(tempfile.mkdtemp(prefix="landing-part-"), f"part-{i:05d}.parquet")
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return files


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_restart_between_batches(spark, job, sql):
    source = folder("odd")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    data = os.path.join(work, "data")
    files = _split_landing(source, data, parts=4)
    landing = os.path.join(data, "landed_lines.parquet")
    os.makedirs(landing)
    state = os.path.join(work, "state")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, landing)
    job(spark, data, state)           # first run stops after the first half
    for f in files[half:]:
        shutil.copy(f, landing)
    result = job(spark, data, state)  # restarted from its checkpoint
    assert_same_rows(result, duck(source), sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_reading_order_does_not_matter(spark, job, sql):
    """Redeliveries are read before the first delivery of their file, and each
    delivery that is read early is cut over two files."""
    source = folder("odd")
    work = tempfile.mkdtemp(prefix="stream-order-")
    data, state = os.path.join(work, "data"), os.path.join(work, "state")
    (whole,) = map(pq.read_table, _split_landing(source, data, parts=1))
    again = {r[0] for r in duck(source).sql(
        "SELECT DISTINCT drop_id FROM landed_lines QUALIFY dense_rank() OVER "
        "(PARTITION BY file_name ORDER BY landed_at, drop_id) > 1").fetchall()}
    assert again
    # Files 0 and 1: odd and even lines of redeliveries; file 2: the first deliveries.
    rows = zip(whole.column("drop_id").to_pylist(), whole.column("line_no").to_pylist())
    file_of = [line_no % 2 if drop_id in again else 2 for drop_id, line_no in rows]
    landing = os.path.join(data, "landed_lines.parquet")
    os.makedirs(landing)
    for k in range(3):
        pq.write_table(whole.filter([f == k for f in file_of]),
                       os.path.join(landing, f"part-{k}.parquet"))
        result = job(spark, data, state)
    assert_same_rows(result, duck(source), sql)


def _incremental_jobs():
    from starmart.plans import increments, landed_sql
    from starmart.sources.tables import ACCOUNT_ADDRESSES, ACCOUNTS, read_table

    def accounts_upsert(spark, data, state):
        return increments.upsert_master(
            spark, state, read_table(spark, data, "accounts"),
            increments.read_landed(spark, data), ACCOUNTS, "customer_key")

    def addresses_upsert(spark, data, state):
        return increments.upsert_master(
            spark, state, read_table(spark, data, "account_addresses"),
            increments.read_landed(spark, data), ACCOUNT_ADDRESSES, "address_number")

    return [
        (increments.incremental_stage_load, landed_sql.INCREMENTAL_STAGE_LOAD_SQL),
        (increments.merge_fact_increment, landed_sql.MERGE_FACT_INCREMENT_SQL),
        (accounts_upsert, landed_sql.UPSERT_ACCOUNT_MASTER_SQL),
        (addresses_upsert, landed_sql.UPSERT_ADDRESS_MASTER_SQL),
    ]


@pytest.mark.parametrize("index", range(4))
def test_incremental_jobs_applied_in_two_runs(spark, index):
    job, sql = _incremental_jobs()[index]
    source = folder("odd")
    work = tempfile.mkdtemp(prefix="incremental-")
    data = os.path.join(work, "data")
    files = _split_landing(source, data, parts=4)
    landing = os.path.join(data, "landed_lines.parquet")
    os.makedirs(landing)
    state = os.path.join(work, "state")
    for f in files[:2]:
        shutil.copy(f, landing)
    job(spark, data, state)
    for f in files[2:]:
        shutil.copy(f, landing)
    job(spark, data, state)
    assert_same_rows(job(spark, data, state), duck(source), sql)


def test_merge_reads_only_the_months_it_touches(spark):
    from starmart.plans import increments

    root = os.path.join(tempfile.mkdtemp(prefix="months-"), "fact")
    # Made-up rows: dated, with an impossible month, and undated.
    fact = increments.with_order_month(spark.createDataFrame(
        [("a", "03/05/2019"), ("b", "03/06/2019"), ("c", "03/13/2019"), ("d", None)],
        "item string, date_key string"))
    increments.write_batch(fact, root, 0, "order_month")
    target = increments.read_batches(spark, root, "item string, date_key string, order_month string")
    found = increments.rows_of_months(target, fact.where("item = 'a'"))
    assert [r.item for r in found.collect()] == ["a"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "order_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    rest = increments.rows_of_months(target, fact.where("item = 'd'"))
    assert sorted(r.item for r in rest.collect()) == ["c", "d"]


def test_account_history_merged_over_two_runs(spark):
    from starmart.plans import increments, landed_sql
    from starmart.sources.tables import ACCOUNTS
    from tests.test_landed import _replay_history

    source = folder("odd")
    con = duck(source)
    cols = ", ".join(ACCOUNTS.columns)
    want = _replay_history(
        con.sql(f"SELECT {cols} FROM accounts").fetchall(),
        con.sql(f"SELECT {cols}, landed_at FROM ({landed_sql.parsed_sql(ACCOUNTS, exact=True)}) p "
                "ORDER BY landed_at, drop_id, line_no").fetchall(),
    )
    work = tempfile.mkdtemp(prefix="history-")
    data = os.path.join(work, "data")
    files = _split_landing(source, data, parts=4)
    landing = os.path.join(data, "landed_lines.parquet")
    os.makedirs(landing)
    state = os.path.join(work, "state")
    # The first file holds only invoice deliveries, so the account delivery
    # arrives in the second run and is merged into the stored history.
    shutil.copy(files[0], landing)
    first = increments.customer_history_scd2(spark, data, state).count()
    assert first == con.sql(f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM accounts)"
                            ).fetchall()[0][0]
    for f in files[1:]:
        shutil.copy(f, landing)
    got = increments.customer_history_scd2(spark, data, state).collect()
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_account_history_with_several_deliveries(spark):
    """Two extra account deliveries, made up for the test from the real one:
    new phone numbers for some keys, one line re-sent unchanged, one key
    changed back to an earlier version."""
    import datetime as dt

    import pyarrow as pa

    from starmart.plans import increments, landed_sql
    from starmart.sources.tables import ACCOUNTS
    from tests.test_landed import _replay_history

    source = folder("odd")
    work = tempfile.mkdtemp(prefix="history-many-")
    data = os.path.join(work, "data")
    os.makedirs(data)
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != "landed_lines.parquet":
            shutil.copy(os.path.join(source, name), data)
    landed = pq.read_table(os.path.join(source, "landed_lines.parquet")).to_pylist()
    accounts = sorted((r for r in landed if r["dataset"] == "accounts"),
                      key=lambda r: r["line_no"])
    header, body = accounts[0], [r for r in accounts[1:] if r["line"].count(",") == 11]
    top = max(r["drop_id"] for r in landed)
    later = max(r["landed_at"] for r in landed) + dt.timedelta(days=1)

    def delivery(drop_id, when, lines):
        rows = [dict(header, drop_id=drop_id, landed_at=when, line_no=1,
                     file_name=f"inbound/accounts/extra_{drop_id}.txt")]
        for i, line in enumerate(lines, start=2):
            rows.append(dict(header, drop_id=drop_id, landed_at=when, line_no=i, line=line,
                             file_name=f"inbound/accounts/extra_{drop_id}.txt"))
        return rows

    def with_phone(line, phone):
        fields = line.split(",")
        fields[8] = phone
        return ",".join(fields)

    changed = [with_phone(r["line"], f"555-{i:04d}") for i, r in enumerate(body[:6])]
    second = delivery(top + 1, later, changed + [body[6]["line"]])
    third = delivery(top + 2, later + dt.timedelta(days=1),
                     [body[0]["line"], changed[1], with_phone(body[2]["line"], "555-9999")])
    schema = pq.read_schema(os.path.join(source, "landed_lines.parquet"))
    landing = os.path.join(data, "landed_lines.parquet")
    os.makedirs(landing)
    state = os.path.join(work, "state")
    for k, rows in enumerate((landed, second, third)):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema),
                       os.path.join(landing, f"part-{k}.parquet"))
        got = increments.customer_history_scd2(spark, data, state).collect()

    con = duck(data)
    con.execute("CREATE OR REPLACE VIEW landed_lines AS "
                f"SELECT * FROM read_parquet('{landing}/*.parquet')")
    cols = ", ".join(ACCOUNTS.columns)
    want = _replay_history(
        con.sql(f"SELECT {cols} FROM accounts").fetchall(),
        con.sql(f"SELECT {cols}, landed_at FROM ({landed_sql.parsed_sql(ACCOUNTS, exact=True)}) p "
                "ORDER BY landed_at, drop_id, line_no").fetchall(),
    )
    assert sorted((tuple(r) for r in got), key=repr) == want
    assert sum(1 for r in got if r.valid_to is not None) > 0
