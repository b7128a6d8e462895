"""Documents with the labels a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


# Most labels a model learns from; that many are small enough to send to every task.
MAX_LABELS = 50_000


def known_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Columns doc_id and label of up to ``MAX_LABELS`` documents outside the held-out fold.

    Which ones is decided by a hash of the id.  A document with several labels
    takes the highest; null ids and labels do not count.
    """
    return F.broadcast(
        labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELS)
    )


def is_held_out(id_column: str, folds: int, held_out: int) -> Column:
    """Whether a row is in the held-out fold, as rows with a null id are."""
    return F.coalesce(fold(id_column, folds) == held_out, F.lit(True))
