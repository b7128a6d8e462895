"""Edge cases of the CSV export, the raw landing round trip and the delimited scan.

All rows here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import tempfile

from starmart.plans import pipeline
from starmart.sources.delimited import scan_delimited
from tests.conftest import folder


def _part_files(path):
    return [f for f in glob.glob(os.path.join(path, "part-*"))]


def _lines(path):
    (only,) = _part_files(path)
    with open(only, encoding="utf-8") as fh:
        return fh.read().split("\n")


def test_delimited_scan_edge_cases(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    body = ["1,,x", "2,\\N,null", "3", "4,a,b,c", '5,"a,b",c']
    for name, end in (("lf.txt", "\n"), ("crlf.txt", "\r\n")):
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(end.join(["h1,h2,h3", *body]) + end)
    got = [tuple(r) for r in scan_delimited(spark, root, ("a", "b", "c"), ",").collect()]
    one = [("1", "", "x"), ("2", None, "null"), ("3", None, None), ("4", "a", "b"),
           ("5", '"a', 'b"')]
    assert sorted(map(repr, got)) == sorted(map(repr, one * 2))


def test_restart_publish_leaves_one_file_per_output(spark):
    from starmart.context import state_dir

    root = state_dir(spark, "restart_publish", folder("sf0.001"))
    # A stopped earlier run: a stray part file and an uncommitted attempt.
    for name in pipeline.OUTPUTS:
        os.makedirs(os.path.join(root, name, "_temporary", "0"), exist_ok=True)
        with open(os.path.join(root, name, "part-99999-stale.csv"), "w") as fh:
            fh.write("stale\n")
    counts = {r.output: r.row_count for r in
              pipeline.run_restart_publish(spark, folder("sf0.001")).collect()}
    fresh = {r.output: r.row_count for r in
             pipeline.run_publish_star_schema(spark, folder("sf0.001")).collect()}
    assert counts == fresh
    for name in pipeline.OUTPUTS:
        assert len(_part_files(os.path.join(root, name))) == 1
        assert not os.path.exists(os.path.join(root, name, "_temporary"))
