"""Join of near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts that agree in some band of their MinHash values are candidates.  Their
values are then compared a few at a time; a pair is given up as soon as the
chance that it reaches the threshold, given the matches so far, falls below a
tolerance.  What is left is verified on the n-grams themselves.

Equal texts are joined once, as one node.  A bucket of many texts is cut into
blocks that are compared two at a time, each pair of blocks in one task, and a
task returns a row per text (its links, and the least text it hangs together
with), so neither a task nor the output grows with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import checkpoint_root
from starmart.llm import arrow, words
from starmart.sources.tables import read_table

NGRAM = 5
THRESHOLD = 0.8
# A pair at the threshold is missed by every band with a chance of 3e-6.
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
STEP = 16  # MinHash values compared between two looks at the posterior
TOLERANCE = 1e-6
BLOCK = 400  # texts of a bucket that are compared in one task, twice that for two blocks

_random = np.random.default_rng(20)
_FLIP = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_TURN = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest matches among ``compared`` MinHash values that keep a pair alive.

    With a uniform prior, the similarity after m matches of n has a Beta(m + 1,
    n - m + 1) posterior; its mass above the threshold is the chance of at most
    m successes in n + 1 trials.
    """
    mass = 0.0
    for matches in range(compared + 1):
        mass += (
            math.comb(compared + 1, matches)
            * threshold**matches
            * (1 - threshold) ** (compared + 1 - matches)
        )
        if mass >= tolerance:
            return matches
    return compared


def ngram_hashes(data: np.ndarray, cuts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, with repeats, and n + 1 offsets.

    A text of fewer than n words, but not none, has all its words as one n-gram.
    """
    hashes, first = words.word_hashes(data, cuts)
    counts = np.diff(first)
    at = np.arange(len(hashes))
    end = np.repeat(first[1:], counts)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        inside = at + k < end
        total[inside] += hashes[at[inside] + k] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
    begins = (at + n <= end) | (at == np.repeat(first[:-1], counts))
    kept = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    return words.mix(total[begins]), np.concatenate(([0], np.cumsum(kept)))


def signatures(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each text that has an n-gram."""
    starts = cuts[:-1][np.diff(cuts) > 0]
    out = np.empty((len(starts), HASHES), np.uint32)
    if len(starts):
        for k in range(HASHES):
            turned = ((hashes ^ _FLIP[k]) * _TURN[k]) >> np.uint64(32)
            out[:, k] = np.minimum.reduceat(turned, starts)
    return out


def _sign(n: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.chunks(batches, "text"):
            hashes, cuts = ngram_hashes(*arrow.flat(batch.column("text")), n)
            values = signatures(hashes, cuts)
            ends = np.concatenate(([0], np.cumsum((np.diff(cuts) > 0) * HASHES)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("id"), arrow.binary(values.ravel(), ends)],
                ["text_key", "id", "signature"],
            )

    return sign


def _ngram_sets(n: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.chunks(batches, "text"):
            hashes, cuts = ngram_hashes(*arrow.flat(batch.column("text")), n)
            each = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in each])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), arrow.binary(np.concatenate(each), ends)],
                ["node", "ngrams"],
            )

    return sets


def candidate_pairs(
    values: np.ndarray, sides: np.ndarray, band: int, least: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that this bucket answers for and that may reach the threshold.

    A pair belongs to the first band in which it agrees.  Rows with side 0 pair
    with all; those with another side only with the other side.
    """
    i, j = np.triu_indices(len(values), 1)
    keep = (sides[i] == 0) | (sides[i] != sides[j])
    i, j = i[keep], j[keep]
    if band:
        earlier = values[:, : band * BAND_ROWS]
        fresh = np.ones(len(i), bool)
        for a in range(0, len(i), 1 << 14):
            part = slice(a, a + (1 << 14))
            same = (earlier[i[part]] == earlier[j[part]]).reshape(-1, band, BAND_ROWS)
            fresh[part] = ~same.all(2).any(1)
        i, j = i[fresh], j[fresh]
    matches = np.zeros(len(i), np.int64)
    for stop in range(STEP, HASHES + 1, STEP):
        part = values[:, stop - STEP : stop]
        matches += (part[i] == part[j]).sum(1)
        alive = matches >= least[stop]
        i, j, matches = i[alive], j[alive], matches[alive]
    return i, j


def shared_ngrams(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    n, width = len(cuts) - 1, 4096
    owner = np.repeat(np.arange(n), np.diff(cuts))
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float32)
    edges = np.searchsorted(column, np.arange(0, common.sum() + width, width))
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        block = np.zeros((n, min(width, int(common.sum()) - k * width)), np.float32)
        block[owner[a:b], column[a:b] - k * width] = 1
        total += block @ block.T
    return total


def _least_connected(i: np.ndarray, j: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node the least one that the pairs connect it with."""
    least = nodes.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        if (least == before).all():
            return least


def _prune(least: dict[int, int]):
    def prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of texts that have a candidate left in their cell."""
        for table, edges in arrow.whole_groups(batches, "cell"):
            values = arrow.flat(table["signature"], np.uint32)[0].reshape(-1, HASHES)
            sides, bands = table["side"].to_numpy(), table["band"].to_numpy()
            alive = np.zeros(len(values), bool)
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a > 1:
                    i, j = candidate_pairs(values[a:b], sides[a:b], bands[a], least)
                    alive[a + i] = alive[a + j] = True
            yield from table.filter(pa.array(alive)).to_batches()

    return prune


def _verify(least: dict[int, int], threshold: float):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each text within its cell, and the least text they lead to."""
        for table, edges in arrow.whole_groups(batches, "cell"):
            values = arrow.flat(table["signature"], np.uint32)[0].reshape(-1, HASHES)
            hashes, cuts = arrow.flat(table["ngrams"], np.uint64)
            sides, bands = table["side"].to_numpy(), table["band"].to_numpy()
            nodes, sizes = table["node"].to_numpy(), np.diff(cuts)
            links, reached = np.zeros(len(nodes), np.int64), nodes.copy()
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a < 2:
                    continue
                i, j = candidate_pairs(values[a:b], sides[a:b], bands[a], least)
                both = shared_ngrams(hashes[cuts[a] : cuts[b]], cuts[a : b + 1] - cuts[a])[i, j]
                either = sizes[a + i] + sizes[a + j] - both
                similar = both >= threshold * either - 1e-6
                i, j = i[similar], j[similar]
                links[a:b] += np.bincount(i, minlength=b - a) + np.bincount(j, minlength=b - a)
                reached[a:b] = _least_connected(i, j, nodes[a:b])
            found = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[found]) for x in (nodes, links, reached)], ["node", "links", "reached"]
            )

    return verify


def connected(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (node, reached) is connected with.

    Labels spread to neighbours and then skip along themselves, so that the
    number of passes follows the logarithm of the longest chain.
    """
    both = edges.union(edges.select("reached", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("reached")).alias("label"))
    labels = labels.checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "reached"), "reached")
            .groupBy("node").agg(F.min("label").alias("near"))
        )
        spread = labels.join(near, "node").select("node", F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = spread.join(jump, "label").select("node", F.least("label", "next").alias("label"))
        after = after.checkpoint()
        moved = after.join(labels.withColumnRenamed("label", "was"), "node").where("label < was")
        if moved.isEmpty():
            return after
        labels = after


def text_key(text: str) -> F.Column:
    """128-bit key of a text's content."""
    return F.unhex(F.md5(F.col(text)))


def row_key(text_key: F.Column, row_id: F.Column) -> F.Column:
    """Key of a row by its text and id, which spreads the copies of a text over many tasks."""
    return F.md5(F.concat_ws(":", F.hex(text_key), row_id.cast("long").cast("string")))


def similar_texts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """One row per distinct text that has a word: its copies, links and class.

    Columns: text_key, least_id and n_copies of the rows with this text, n_links
    (other texts whose similarity reaches ``threshold``), class_id, the least id
    among all texts connected by links (null if none of them has an id), and
    stands_for_class, true for one text of each class, which has that id.  Rows
    with a repeated id are told apart by their texts.  Thresholds below 0.8 need
    more bands than this module uses.
    """
    checkpoint_root(documents.sparkSession)
    least = {
        k: least_matches(k, threshold, tolerance) for k in range(STEP, HASHES + 1, STEP)
    }
    rows = documents.select(
        text_key(text_column).alias("text_key"),
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
    ).where(F.col("text").isNotNull())
    texts = (
        rows.mapInArrow(_sign(ngram), "text_key binary, id long, signature binary")
        .where(F.length("signature") > 0)
        .groupBy("text_key")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("n_copies"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    width = BAND_ROWS * 4
    bands = texts.select("node", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"),
                         "signature").select(
        "node", "band",
        F.xxhash64("band", F.expr(f"substring(signature, band * {width} + 1, {width})"))
        .alias("bucket"),
    )
    crowded = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = (
        bands.join(crowded, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "node", "band",
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            F.when(F.col("own") == F.col("other"), 0)
            .when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
    return _links(rows, texts, cells, least, ngram, threshold)


def _links(rows, texts, cells, least, ngram, threshold) -> DataFrame:
    kind = "cell long, side int, band int, node long, signature binary"
    order = [x.split()[0] for x in kind.split(", ")]
    alive = (
        cells.join(texts.select("node", "signature"), "node").select(*order)
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_prune(least), kind)
        .checkpoint()
    )
    needed = texts.join(alive.select("node").distinct(), "node", "left_semi")
    key = row_key(F.col("text_key"), F.col("id"))
    ngrams = (
        rows.select(key.alias("row_key"), "text")
        .join(needed.select(key.alias("row_key"), "node"), "row_key")
        .dropDuplicates(["node"])
        .select("node", "text")
        .mapInArrow(_ngram_sets(ngram), "node long, ngrams binary")
    )
    found = (
        alive.join(ngrams, "node").select(*order, "ngrams")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_verify(least, threshold), "node long, links long, reached long")
        .checkpoint()
    )
    classes = connected(found.where("reached < node").select("node", "reached"))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    known = texts.drop("signature").join(links, "node", "left").join(classes, "node", "left")
    known = known.withColumn("label", F.coalesce("label", "node")).checkpoint()
    classes = known.groupBy("label").agg(
        F.min("id").alias("class_id"),
        F.min_by("node", F.struct(F.col("id").isNull(), "id", "node")).alias("standing"),
    )
    return known.join(classes, "label").select(
        "text_key", F.col("id").alias("least_id"), "n_copies",
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "class_id",
        (F.col("node") == F.col("standing")).alias("stands_for_class"),
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """One row per document: its id, class_id, n_links and n_copies.

    See ``similar_texts``.  A null text, or one without a word, is a class of its
    own without links.
    """
    texts = similar_texts(documents, id_column, text_column, **options)
    return (
        documents.select(F.col(id_column), text_key(text_column).alias("text_key"))
        .join(texts, "text_key", "left")
        .select(
            id_column,
            F.coalesce("class_id", F.col(id_column).cast("long")).alias("class_id"),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("n_copies", F.lit(1).cast("long")).alias("n_copies"),
        )
    )


def one_of_each(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """The documents without near copies: the one with the least id stays of each class.

    Documents without a word all stay, but rows equal in id and text count as one.
    """
    texts = similar_texts(documents, id_column, text_column, **options)
    standing = texts.where("stands_for_class").select(
        row_key(F.col("text_key"), F.col("least_id")).alias("_standing"))
    wordless = ~F.coalesce(F.col(text_column), F.lit("")).rlike(words.WORD)
    return (
        documents.withColumn("_row", row_key(text_key(text_column), F.col(id_column)))
        .join(standing, F.col("_row") == F.col("_standing"), "left")
        .where(F.col("_standing").isNotNull() | wordless)
        .dropDuplicates(["_row"])
        .select(*documents.columns)
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the documents: five-word n-grams, similarity 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"))
