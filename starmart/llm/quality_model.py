"""Text quality learned from trusted good texts and unlabelled ones.

Texts are described by a few measures of how they are written, each cut into
levels.  An additive logistic model over the levels minimises the non-negative
unbiased risk: the loss of trusted texts as positives, plus the loss of all
texts as negatives less the share that positives among them cause, which may
not fall below zero.  That needs the share of good texts, estimated from the
data as well.

Texts with the same levels count as one weighted example, so the fit covers
every document while the driver sees at most ``(len(EDGES) + 1) ** measures`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import checkpoint_root
from starmart.llm.columns import set_aside
from starmart.llm.labels import is_held_out, known_labels
from starmart.sources.tables import read_table

SYMBOLS = "#*$%&|<>{}[]\\^~="
# Shares of a text's words from which on the next level begins.
EDGES = (0.0, 0.02, 0.1, 0.3)
LEVELS = len(EDGES) + 1
MEASURES = ("symbols", "shouted", "exclaimed", "repeated", "long_words", "short_lines")
GOOD = 0.7
FOLDS, HELD_OUT = 4, 2


def measures(text: str) -> list[float]:
    """Per word of a text: odd symbols, shouted words, exclamation marks, words equal to
    the one before, words of over 25 letters, and lines of fewer than three words."""
    words = text.split()
    if not words:
        return [1.0] * len(MEASURES)
    counts = (
        sum(map(text.count, SYMBOLS)),
        sum(len(w) > 1 and w.isupper() for w in words),
        text.count("!"),
        sum(map(str.__eq__, words, words[1:])),
        sum(len(w) > 25 for w in words),
        sum(0 < len(line.split(None, 3)) < 3 for line in text.split("\n")),
    )
    return [n / len(words) for n in counts]


def _levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([measures(x or "") for x in batch.column("text").to_pylist()])
        levels = (values.reshape(-1, len(MEASURES), 1) > np.array(EDGES)).sum(2)
        cells = levels @ (LEVELS ** np.arange(len(MEASURES)))
        others = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*others, pa.array(cells, pa.int64())], [*names, "cell"])


def estimate_share(trusted: np.ndarray, every: np.ndarray) -> float:
    """Share of positives among all examples, from both groups' counts per cell.

    Where texts are most often trusted, nearly all are positive: the ratio of the
    two densities over the cells where it is least, up to half of the trusted texts.
    """
    density, among = trusted / trusted.sum(), every / every.sum()
    order = np.argsort(np.where(density > 0, among / np.maximum(density, 1e-12), np.inf))
    half = order[: np.searchsorted(np.cumsum(density[order]), 0.5) + 1]
    return float(np.clip(among[half].sum() / density[half].sum(), 0.05, 0.95))


def fit(cells: np.ndarray, trusted: np.ndarray, every: np.ndarray, share: float) -> np.ndarray:
    """Weights, a row per measure and a column per level, by gradient descent on the risk."""
    place = cells[:, None] // LEVELS ** np.arange(len(MEASURES)) % LEVELS
    at = place + np.arange(len(MEASURES)) * LEVELS
    weights = np.zeros(len(MEASURES) * LEVELS)
    positive, unlabelled = trusted / trusted.sum(), every / every.sum()
    speed, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 2001):
        chance = 1 / (1 + np.exp(-weights[at].sum(1)))
        loss = -np.log(np.maximum(1 - chance, 1e-12))
        negative = (unlabelled - share * positive) * loss
        if negative.sum() >= 0:
            pull = (unlabelled - share * positive) * chance - share * positive * (1 - chance)
        else:  # overfitted: step back until the negative part is no longer below zero
            pull = -(unlabelled - share * positive) * chance
        slope = np.bincount(at.ravel(), np.repeat(pull, len(MEASURES)), len(weights)) + 1e-5 * weights
        speed = 0.9 * speed + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights.reshape(len(MEASURES), LEVELS)


def score_quality(texts: DataFrame) -> DataFrame:
    """Texts with a column label (1 trusted) scored from 0 to 1; text and label are dropped.

    All other columns stay; one named score is replaced.  Empty texts are scored like any other.  Without any
    trusted text every score is 0.5.
    """
    checkpoint_root(texts.sparkSession)
    others, named_again = set_aside(texts, "text", "label", "score")
    kept = texts.select(*others, "label", "text")
    schema = kept.drop("text").withColumn("cell", F.lit(0).cast("long")).schema
    rows = kept.mapInArrow(_levels, schema).checkpoint()
    counts = rows.groupBy("cell").agg(
        F.count("*").alias("every"), F.count_if(F.col("label") == 1).alias("trusted")
    ).toPandas()
    trusted, every = (counts[c].to_numpy(float) for c in ("trusted", "every"))
    if not trusted.sum():
        return rows.select(*named_again, F.lit(0.5).alias("score"))
    weights = fit(counts["cell"].to_numpy(), trusted, every, estimate_share(trusted, every))
    total = F.lit(0.0)
    for k, row in enumerate(weights.tolist()):
        level = F.floor(F.col("cell") / LEVELS**k) % LEVELS
        total += F.get(F.array(*map(F.lit, row)), level.cast("int"))
    return rows.select(*named_again, (1 / (1 + F.exp(-total))).alias("score"))


def run_quality_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned outside the held-out quarter."""
    known = known_labels(read_table(spark, folder, "labels"), "quality", FOLDS, HELD_OUT)
    rows = read_table(spark, folder, "documents").select("doc_id", "text").join(known, "doc_id", "left")
    return score_quality(rows).select(
        "doc_id", is_held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
