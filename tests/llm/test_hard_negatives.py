"""Hard negatives, on made-up vectors, by comparing every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, shard string, anchor string, rank string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def _vectors(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)


def _usable(row):
    number, label, vector = row
    return None not in (number, label, vector) and all(x is not None and math.isfinite(x) for x in vector)


def _expected(rows, every, k=5):
    width = max((len(r[2]) for r in rows if r[2]), default=0)
    rows = [(i, c, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (width - len(v)))
            for i, c, v in filter(_usable, rows)]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, c) for i, c, v in rows)
        for p, positive, _ in [x for x in ranked if x[2] == label and x[1] != anchor][:k]:
            near = [x for x in ranked if x[2] != label and -80 * p <= -100 * x[0] <= -100 * p][:k]
            out += [(anchor, positive, at, i, -p, -s) for at, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def _got(frame):
    assert frame.columns == COLUMNS
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize("shard_rows", [40, hard_negatives.SHARD_ROWS])
def test_matches_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "_LEAF", 4)
    monkeypatch.setattr(hard_negatives, "_FANOUT", 3)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(500)]
    rows += [(i, rng.randrange(2), centres[0]) for i in range(500, 600)]
    got = _got(hard_negatives.hard_negatives(_vectors(spark, rows), F.col("vec_id") % 20 == 0))
    assert got == _expected(rows, 20) and len(got) > 200


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 2, [0.9, 1.9, 5.0]), (3, 2, [1.0, 0.0]), (4, None, [1.0, 2.0]),
            (5, 1, None), (None, 2, [1.0, 2.0]), (6, 2, [math.nan, 1.0]), (7, 2, [math.inf, 1.0]), (8, 2, [None, 1.0]),
            (9, 3, []), (10, 3, [-1.0, -2.0]), (11, 1, [-1.0, 0.5]), (12, 2, [1.0, 0.0])]
    vectors = _vectors(spark, rows)
    assert _got(hard_negatives.hard_negatives(vectors, F.col("vec_id") % 1 == 0)) == _expected(rows, 1)
    assert _got(hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 1 == 0)) == []


def test_boxes_hold_their_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-300, 300, (5000, 9))
    tree = hard_negatives.BoxTree(np.arange(5000), vectors)
    assert sorted(tree.ids) == list(range(5000)) and (vectors[tree.ids] == tree.vectors).all()
    anchor = rng.integers(-300, 300, 9)
    low, high = tree.bounds(anchor, slice(0, tree.n_leaves))
    for (start, end), least, most in zip(tree.children, low, high, strict=False):
        scores = tree.vectors[start:end] @ anchor
        assert least <= scores.min() and scores.max() <= most and end - start <= 64
