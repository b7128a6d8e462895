"""Itemset miners against brute-force counting; learned models by their purpose."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from starmart.plans import mining, mining_sql
from tests.conftest import duck, folder


def _brute_force_itemsets(path):
    baskets = [set(items) for _, items in duck(path).sql(mining_sql.BASKETS_SQL).fetchall()]
    counts = Counter()
    for b in baskets:
        items = sorted(b)
        for size in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, size))
    min_count = max(3, math.ceil(0.001 * len(baskets)))
    return {s: c for s, c in counts.items() if c >= min_count}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_itemsets_and_pairs_match_brute_force(spark, sf):
    path = folder(sf)
    want = _brute_force_itemsets(path)
    found = mining.run_frequent_itemsets(spark, path).collect()
    got = {tuple(r["items"]): r["support"] for r in found}
    assert got == want
    assert all(r["size"] == len(r["items"]) for r in found)
    pairs = {(r.item_a, r.item_b): r for r in mining.run_market_basket_pairs(spark, path).collect()}
    want_pairs = {s: c for s, c in want.items() if len(s) == 2}
    assert set(pairs) == set(want_pairs)
    for (a, b), r in pairs.items():
        assert r.support == want_pairs[(a, b)]
        assert r.confidence_ab == pytest.approx(r.support / want[(a,)])
        assert r.confidence_ba == pytest.approx(r.support / want[(b,)])
