"""The trie of shared beginnings, on conversations made up for the tests."""

import random
from collections import defaultdict

from starmart.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def _turns(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def _expected(conversations):
    """Node rows of {conversation: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        below = [totals[x] for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(x for x, _ in below) or 1, own + sum(x for _, x in below))
        parent = min(members[node[:-1]]) if node else None
        rows.append((len(node), min(members[node]), parent, len(members[node]), len(below), *totals[node]))
    return sorted(rows, key=repr)


def _got(paths):
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    return sorted(map(tuple, conversation_trie.subtree_totals(paths).select(*columns).collect()), key=repr)


def test_matches_brute_force(spark):
    rng = random.Random(8)
    conversations = {
        c: [("user" if k % 2 else "assistant", "t" * rng.randrange(4)) for k in range(rng.randrange(1, 9))]
        for c in range(300)
    }
    conversations |= {c: [("user", "same")] * 30 for c in range(300, 420)}
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert _got(conversation_trie.conversation_paths(_turns(spark, rows))) == _expected(conversations)


def test_odd_rows(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "system", "a"), (None, 0, "user", "lost"),
            (2, 1, "", ""), (2, 2, "system", "a"), (2, 2, "system", "a"), (3, 0, "sys", "tema"), (-4, 0, "", "x" * 50_000)]
    named = spark.createDataFrame([(2,), (7,), (7,), (None,)], "conv_id long")
    got = _got(conversation_trie.conversation_paths(_turns(spark, rows), named))
    assert got == _expected({
        1: [("", ""), ("system", "a"), ("user", "b")], 2: [("", ""), ("system", "a"), ("system", "a")],
        3: [("sys", "tema")], -4: [("", "x" * 50_000)], 7: []})
    assert _got(conversation_trie.conversation_paths(_turns(spark, rows[:1]).limit(0))) == []


def test_queue_spills_and_keeps_order():
    rng, queue, waiting = random.Random(1), conversation_trie.SpillingQueue(in_memory=7), []
    for step in range(40):
        for _ in range(rng.randrange(12)):
            item = (step + rng.randrange(9), rng.random())
            queue.push(item)
            waiting.append(item)
        due = sorted(x for x in waiting if x[0] <= step)
        assert list(queue.pop_through((step,))) == due
        waiting = [x for x in waiting if x[0] > step]
    assert len(waiting) == len(list(queue.pop_through((100,))))
