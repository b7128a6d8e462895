"""Hard negatives for contrastive training, from R-trees over the vectors.

The vectors are dealt to shards by label and first component.  A shard packs its part by
sort-tile-recursive into boxes, in a tree per label.  A box bounds every component, and so
the inner product of an anchor with all vectors in it.  Boxes are opened best bound first,
until none can hold a score that is asked for and reaches the k-th best found.
"""

from __future__ import annotations

import heapq
import math
import posixpath
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.context import run_dir

SHARD_ROWS = 250_000  # vectors that a task holds at once
_LEAF = 64  # vectors in a lowest box
_FANOUT = 16  # boxes in a box
_TILED = 3  # components that vectors are sorted by
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def _tiles(vectors: np.ndarray, rows: np.ndarray, components: Sequence[int]) -> Iterator[np.ndarray]:
    """Rows in groups of up to ``_LEAF`` neighbours: slabs by one component, tiled by the next."""
    if len(rows) <= _LEAF:
        yield rows
        return
    rows = rows[np.argsort(vectors[rows, components[0]], kind="stable")]
    n_slabs = math.ceil(math.ceil(len(rows) / _LEAF) ** (1 / len(components)))
    size = _LEAF * math.ceil(len(rows) / _LEAF / n_slabs)
    for at in range(0, len(rows), size):
        if len(components) > 1:
            yield from _tiles(vectors, rows[at : at + size], components[1:])
        else:
            yield rows[at : at + size]


class BoxTree:
    """R-tree over integer vectors with ids; children of a box lie next to each other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        spread = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:_TILED]
        tiles = list(_tiles(vectors, np.arange(len(ids)), spread)) if len(spread) else [np.arange(len(ids))]
        order = np.concatenate(tiles)
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.cumsum([0, *map(len, tiles)])
        low, high = (f.reduceat(self.vectors, starts[:-1], axis=0) for f in (np.minimum, np.maximum))
        self.n_leaves = level = len(tiles)
        lows, highs, children = [low], [high], [np.stack((starts[:-1], starts[1:]), axis=1)]
        first = 0
        while level > 1:
            cuts = np.arange(0, level, _FANOUT)
            low, high = np.minimum.reduceat(low, cuts, axis=0), np.maximum.reduceat(high, cuts, axis=0)
            lows.append(low)
            highs.append(high)
            children.append(first + np.stack((cuts, np.minimum(cuts + _FANOUT, level)), axis=1))
            first, level = first + level, len(cuts)
        self.low, self.high, self.children = map(np.concatenate, (lows, highs, children))

    def bounds(self, anchor: np.ndarray, boxes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that a vector in each of the boxes can have."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        low, high = self.low[boxes], self.high[boxes]
        return low @ up + high @ down, high @ up + low @ down


class _Best:
    """The best ``k`` rows with scores from ``low`` to ``high``; ties go to smaller ids."""

    def __init__(self, k: int, low: int, high: int):
        self.k, self.low, self.high = k, low, high
        self.rows: list[tuple[int, int]] = []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(fits):
            found = zip((-scores[fits]).tolist(), ids[fits].tolist(), strict=True)
            self.rows = heapq.nsmallest(self.k, [*self.rows, *found])
            if len(self.rows) == self.k:
                self.low = -self.rows[-1][0]


def search(trees: Iterable[BoxTree], anchor: np.ndarray, wanted: Sequence[_Best], without: int | None = None) -> None:
    """Fill ``wanted`` from all trees, leaving out the row with id ``without``."""
    queue: list[tuple[int, int, int, int]] = []
    trees = list(trees)

    def open_boxes(tree: int, boxes: slice) -> None:
        lower, upper = trees[tree].bounds(anchor, boxes)
        for at, (least, most) in enumerate(zip(lower.tolist(), upper.tolist(), strict=True), boxes.start):
            if any(most >= x.low and least <= x.high for x in wanted):
                heapq.heappush(queue, (-most, least, tree, at))

    for tree, boxes in enumerate(trees):
        open_boxes(tree, slice(len(boxes.low) - 1, len(boxes.low)))
    while queue:
        most, least, tree, at = heapq.heappop(queue)
        due = [x for x in wanted if -most >= x.low and least <= x.high]
        if not due:
            continue
        boxes, inside = trees[tree], slice(*trees[tree].children[at])
        if at >= boxes.n_leaves:
            open_boxes(tree, inside)
            continue
        ids, scores = boxes.ids[inside], boxes.vectors[inside] @ anchor
        if without is not None:
            ids, scores = ids[ids != without], scores[ids != without]
        for x in due:
            x.add(scores, ids)


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows, filled with zeros up to the longest, or cut or filled to ``width``."""
    rows = column.to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, rows), int, len(rows))
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : min(width, len(row))] = row[:width]
    return out


class _Shard:
    """Trees by label, from the vectors of a shard in order of their labels."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts) if parts else None
        self.trees: dict[object, BoxTree] = {}
        self.width = 0
        if table is None:
            return
        vectors = _matrix(table["vector"].combine_chunks())
        self.width = vectors.shape[1]
        ids, labels = table["id"].to_numpy(), table["label"].to_pylist()
        edges = [0, *(i for i in range(1, len(labels)) if labels[i] != labels[i - 1]), len(labels)]
        for start, end in zip(edges, edges[1:], strict=False):
            self.trees[labels[start]] = BoxTree(ids[start:end], vectors[start:end])


def _found(shard: _Shard, anchors: pa.RecordBatch, k: int, low: int, high: int) -> Iterator[tuple]:
    """Rows anchor_id, positive_score, id, score of a shard's best rows.

    An anchor without positive_scores asks for rows of its own label, any other one for
    rows of other labels, per positive score.
    """
    vectors = _matrix(anchors.column("vector"), shard.width)
    columns = (anchors.column(x).to_pylist() for x in ("id", "label", "positive_scores"))
    for vector, anchor, label, positives in zip(vectors, *columns, strict=True):
        if positives is None:
            wanted = [_Best(k, _LOWEST, _HIGHEST)]
            search([shard.trees[label]] if label in shard.trees else [], vector, wanted, without=anchor)
        else:
            # 100 * score lies between low and high times the positive's score.
            wanted = [_Best(k, -(-low * x // 100), high * x // 100) for x in positives]
            search((tree for x, tree in shard.trees.items() if x != label), vector, wanted)
        for positive, best in zip(positives or [None], wanted, strict=True):
            yield from ((anchor, positive, found, -score) for score, found in best.rows)


_FOUND = pa.schema([(x, pa.int64()) for x in ("anchor_id", "positive_score", "id", "score")])


def _search_shards(vectors: DataFrame, anchors: DataFrame, n_shards: int, k: int, low: int, high: int) -> DataFrame:
    """The best rows of every shard for the anchors sent to it."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, shard = None, [], None
        for batch in batches:
            names = batch.column("shard").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            changes = (names[1:] != names[:-1]) | (asks[1:] != asks[:-1])
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(names)]
            for start, end in zip(edges, edges[1:], strict=False):
                if start == end:
                    continue
                if names[start] != current:
                    current, parts, shard = names[start], [], None
                piece = batch.slice(start, end - start)
                if not asks[start]:
                    parts.append(piece)
                    continue
                if shard is None:
                    shard, parts = _Shard(parts), []
                columns = list(zip(*_found(shard, piece, k, low, high), strict=True)) or [[]] * len(_FOUND)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=_FOUND)

    rows = vectors.withColumns({"asks": F.lit(False), "positive_scores": F.lit(None).cast("array<long>")})
    return (
        rows.unionByName(anchors.select("shard", "id", "label", "vector", F.lit(True).alias("asks"), "positive_scores"))
        .repartition(n_shards, "shard").sortWithinPartitions("shard", "asks", "label")
        .mapInArrow(find, ", ".join(f"{x} long" for x in _FOUND.names))
    )


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    k: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Components are multiplied by ``scale`` and rounded down, so that scores, the inner
    products with an anchor, are exact; they must fit 64 bits.  Higher scores come first, then
    smaller ids.  The positives of an anchor are its first ``k`` other rows of the same
    label.  For each one, the first ``k`` rows of other labels are returned whose score is
    ``low`` to ``high`` percent of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.  A
    shorter vector counts as filled with zeros.  Of anchors with equal ids one counts.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    folder = run_dir(spark, "hard_negatives")
    n_shards = max(spark.sparkContext.defaultParallelism, math.ceil(vectors.count() / SHARD_ROWS))
    (
        vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
        .where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & value.isNotNull() & finite)
        .select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
            F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.col("_anchor").alias("anchor"),
        )
        .repartitionByRange(n_shards, "label", F.get("vector", F.lit(0)), "id")
        .withColumn("shard", F.spark_partition_id())
        .write.parquet(posixpath.join(folder, "vectors"))
    )
    rows = spark.read.parquet(posixpath.join(folder, "vectors"))
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("id", "row.*")
    rows = rows.drop("anchor")
    own_shards = anchors.join(rows.select("label", "shard").distinct(), "label")
    positives = _first(
        _search_shards(rows, own_shards.withColumn("positive_scores", F.lit(None).cast("array<long>")),
                       n_shards, k, low, high), k, "anchor_id")
    positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(
        posixpath.join(folder, "positives"))
    positives = spark.read.parquet(posixpath.join(folder, "positives"))
    asked = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    every_shard = anchors.join(asked, "id").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    negatives = _first(_search_shards(rows, every_shard, n_shards, k, low, high), k, "anchor_id", "positive_score")
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
