"""Conversations as a trie of shared beginnings, with totals of every subtree.

Nodes that have few turns below them form shards.  Each shard is sorted by depth, deepest
nodes first, and every node passes its totals on to its parent through a priority queue
that spills to disk.  The nodes above the shards, about the square root of all, are then
processed in the same way, with the totals of the shards' topmost nodes.
"""

from __future__ import annotations

import heapq
import math
import os
import pickle
import posixpath
import tempfile
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.context import run_dir
from starmart.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most

ROOT = bytes(16)
_QUEUED = 500_000  # messages that a queue holds in memory
_BLOCK = 10_000  # messages that are read from disk at once
PATH_SCHEMA = "conv_id long, depth long, node binary, parent binary, n_chars long, n_turns long"
TOTALS_SCHEMA = (
    "node binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
    "saved_chars long, parent binary, parent_conv_id long"
)
_TOTALS = pa.schema([
    (x.split()[0], pa.binary() if x.endswith("binary") else pa.int64()) for x in TOTALS_SCHEMA.split(", ")
])


class SpillingQueue:
    """A priority queue of tuples that keeps most of them on disk, in sorted runs."""

    def __init__(self, in_memory: int = _QUEUED):
        self.in_memory = in_memory
        self.fresh: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.fresh, item)
        if len(self.fresh) > self.in_memory:
            run = self._spilled(sorted(self.fresh))
            self.fresh = []
            heapq.heappush(self.runs, (next(run), id(run), run))

    @staticmethod
    def _spilled(items: list[tuple]) -> Iterator[tuple]:
        """The items again, from an unnamed file where Spark's own tasks spill to."""
        file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        blocks = range(0, len(items), _BLOCK)
        for at in blocks:
            pickle.dump(items[at : at + _BLOCK], file)
        file.seek(0)
        return (item for _ in blocks for item in pickle.load(file))

    def pop_through(self, key: tuple) -> Iterator[tuple]:
        """Take out, in order, all items that begin with ``key`` or a smaller one."""
        size = len(key)
        while True:
            fresh = self.fresh[0] if self.fresh else None
            if self.runs and (fresh is None or self.runs[0][0] < fresh):
                item, name, run = self.runs[0]
                if item[:size] > key:
                    return
                following = next(run, None)
                if following is None:
                    heapq.heappop(self.runs)
                else:
                    heapq.heapreplace(self.runs, (following, name, run))
                yield item
            elif fresh is not None and fresh[:size] <= key:
                yield heapq.heappop(self.fresh)
            else:
                return


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of the nodes along each conversation, from turns in order."""
    node = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("key").to_pylist(), strict=True):
            parent = ROOT if depth == 1 else node
            node = blake2b(parent + turn, digest_size=16).digest()
            nodes.append(node)
            parents.append(parent)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()),
             pa.array(parents, pa.binary()), batch.column("n_chars"), batch.column("n_turns")],
            ["conv_id", "depth", "node", "parent", "n_chars", "n_turns"],
        )


def conversation_paths(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The nodes that each conversation passes, from the root (depth 0) to its last turn.

    A node is a sequence of turns (role, text) and has the same name in all conversations
    that begin with it.  Turns follow by number, null first; those with equal numbers by
    role and then by a digest of the text.  A null role or text is empty.  Rows without a
    conversation id do not count.  ``conversations`` may name more conversations, in its
    column of the same name, so that those without turns count at the root.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    rows = turns.select(
        F.col(conv_column).cast("long").alias("conv_id"), F.col(turn_column).alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
        F.length(text).cast("long").alias("n_chars"),
    ).where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "key")
    paths = rows.select(
        "conv_id", "key", "n_chars", F.row_number().over(order).cast("long").alias("depth"),
        F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("n_turns"),
    ).mapInArrow(_paths, PATH_SCHEMA)
    path = posixpath.join(run_dir(turns.sparkSession, "conversation_trie"), "paths")
    paths.write.parquet(f"{path}/turns")
    paths = turns.sparkSession.read.parquet(f"{path}/turns")
    begun = paths.where("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        named = conversations.select(F.col(conv_column).cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
        without = named.distinct().join(begun, "conv_id", "left_anti")
        begun = begun.unionByName(without.withColumn("n_turns", F.lit(0).cast("long")))
    at_root = begun.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_chars"), "n_turns",
    )
    at_root.write.parquet(f"{path}/root")
    return paths.unionByName(turns.sparkSession.read.parquet(f"{path}/root"))


def _pass_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes' subtrees, from nodes in order of depth (deepest first) and name.

    A node is given out by its parent, which knows its own conversation.  Nodes marked as
    ``top`` have their parents in another task, or none, and are given out at once.
    """
    queue = SpillingQueue()
    for batch in batches:
        out = []
        for node in batch.to_pylist():
            children, leaves, saved = node["n_children"], node["n_leaves"], node["saved_chars"]
            for *_, child in queue.pop_through((-node["depth"], node["node"])):
                children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
                out.append((*child, node["node"], node["conv_id"]))
            total = (node["node"], node["conv_id"], node["depth"], node["n_convs"], children,
                     leaves if children else 1, saved)
            if node["top"]:
                out.append((*total, node["parent"], None))
            else:
                queue.push((1 - node["depth"], node["parent"], total))
        columns = zip(*out, strict=True) if out else [[]] * len(_TOTALS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, f.type) for x, f in zip(columns, _TOTALS, strict=True)], schema=_TOTALS)


def _passed_up(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_pass_up, TOTALS_SCHEMA)


def subtree_totals(paths: DataFrame) -> DataFrame:
    """One row per node of the trie that ``conversation_paths`` describes.

    conv_id is the smallest conversation through the node, n_convs their number and
    parent_conv_id the parent's conv_id.  n_leaves counts the childless nodes of its subtree,
    itself included.  saved_chars is what storing each shared turn once saves there: over
    all its nodes, the characters of the last turn times the conversations but one.
    """
    spark = paths.sparkSession
    folder = run_dir(spark, "conversation_trie")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(posixpath.join(folder, name))
        return spark.read.parquet(posixpath.join(folder, name))

    nodes = written(
        paths.groupBy("node", "parent", "depth", "n_chars").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.sum(F.col("n_turns") - F.col("depth")).alias("n_below"))
        .withColumns({"saved_chars": (F.col("n_convs") - 1) * F.col("n_chars"),
                      "n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}),
        "nodes",
    )
    # Each level has at most this many nodes with more turns than this below them.
    large = math.isqrt(paths.count())
    above = nodes.where(F.col("n_below") > large)
    names = above.select("node", "conv_id")
    if has_at_most(names, DEFAULT_BROADCAST_ROWS):
        names = F.broadcast(names)
    # A shard is the subtree of a node whose parent is above; any conversation through a node leads there.
    shards = (
        paths.join(names, "node", "left_anti").groupBy("conv_id")
        .agg(F.min_by("node", "depth").alias("shard"))
    )
    within = written(
        _passed_up(
            nodes.where(F.col("n_below") <= large).join(shards, "conv_id")
            .withColumn("top", F.col("node") == F.col("shard")).repartition("shard")
        ), "within",
    )
    from_shards = within.where("parent_conv_id IS NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_chars").alias("below"))
    across = _passed_up(
        above.drop("n_children", "n_leaves").join(from_shards, "node", "left")
        .withColumns({
            "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.coalesce("n_leaves", F.lit(0)),
            "saved_chars": F.col("saved_chars") + F.coalesce("below", F.lit(0)),
            "top": F.col("depth") == 0,
        }).repartition(1)
    )
    parents = names.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_conv_id"))
    return (
        within.join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
        .select(*across.columns).unionByName(across)
    )
