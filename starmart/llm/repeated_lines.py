"""Removal of lines that many documents share, such as licences and footers.

Two Bloom filters, one of lines seen once and one of lines seen twice, are filled
from all documents.  Only lines of the second filter, which are nearly all repeats,
go through a shuffle, where they are counted exactly.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.context import run_dir
from starmart.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from starmart.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Bits of a filter, which every task gets whole (32 MB).  With many more lines than an
# eighth of that, more lines are suspected wrongly and shuffled; results stay the same.
FILTER_BITS = 1 << 28
_SEGMENT_BITS = 1 << 23
_PENDING = 1 << 22  # positions a task holds before it passes them on
_SPACE = b" \t\n\v\f\r"


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """A 128-bit digest of every line without outer white space, A-Z as a-z; None if it is short."""
    keys = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip(_SPACE)
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(blake2b(line.lower(), digest_size=16).digest() if long else None)
    return keys


def _positions(keys: Iterable[bytes], bits: int) -> np.ndarray:
    """The two filter bits of every key: one row each."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2) % np.uint64(bits)


def _pieces(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Bits that ``rows`` set, by segment: all of them, and those set at least twice."""
    seen, times = np.unique(np.concatenate(rows), return_counts=True)
    segments, starts = np.unique(seen // _SEGMENT_BITS, return_index=True)
    within = (seen % _SEGMENT_BITS).astype("<u4")
    parts = list(zip(np.split(within, starts[1:]), np.split(times > 1, starts[1:]), strict=True))
    yield pa.RecordBatch.from_arrays(
        [pa.array(segments, pa.int64()), pa.array([x.tobytes() for x, _ in parts]),
         pa.array([x[twice].tobytes() for x, twice in parts])],
        ["segment", "once", "twice"],
    )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The twice-seen filter of each segment, from pieces sorted by segment."""
    current, once, twice = None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": [current], "bits": [np.packbits(twice).tobytes()]})

    for batch in batches:
        for segment, *bits in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
            if segment != current:
                if current is not None:
                    yield done()
                current = segment
                once, twice = np.zeros(_SEGMENT_BITS, bool), np.zeros(_SEGMENT_BITS, bool)
            seen, again = (np.frombuffer(x, "<u4") for x in bits)
            twice[seen[once[seen]]] = True
            twice[again] = True
            once[seen] = True
    if current is not None:
        yield done()


def twice_seen(rows: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> bytes:
    """Filter with both bits of every line that at least two of the rows (column text) have."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                keys = set(line_keys(text.as_py(), min_chars)) - {None}
                if keys:
                    pending.append(_positions(keys, bits).ravel())
                    size += 2 * len(keys)
                if size >= _PENDING:
                    yield from _pieces(pending)
                    pending, size = [], 0
        if pending:
            yield from _pieces(pending)

    merged = (
        rows.select("text").mapInArrow(fill, "segment long, once binary, twice binary")
        .repartition("segment").sortWithinPartitions("segment")
        .mapInArrow(_merge, "segment long, bits binary")
    )
    whole = np.zeros(max(bits, _SEGMENT_BITS) // 8, np.uint8)
    for row in merged.toLocalIterator():  # as many bytes as the filter has
        start = row.segment * _SEGMENT_BITS // 8
        whole[start : start + _SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def suspected_lines(rows: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> DataFrame:
    """Columns id and key of the lines that the twice-seen filter holds, once per row."""
    shared = rows.sparkSession.sparkContext.broadcast(twice_seen(rows, min_chars, bits))

    def suspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            found = [sorted(set(line_keys(text.as_py(), min_chars)) - {None})
                     for text in batch.column("text")]
            keys = [key for of_text in found for key in of_text]
            at = _positions(keys, bits)
            held = (seen[at >> np.uint64(3)] >> (~at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)
            owners = np.repeat(np.arange(len(found)), list(map(len, found)))[held]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owners)),
                 pa.array(keys, pa.binary()).filter(pa.array(held))],
                ["id", "key"],
            )

    schema = T.StructType([rows.schema["id"], T.StructField("key", T.BinaryType())])
    return rows.mapInArrow(suspect, schema)


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    dropped_column: str = "n_dropped",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The documents without lines that ``min_documents`` documents or more have.

    Lines are equal if they are so without outer white space and with A-Z as a-z; shorter
    ones than ``min_chars`` stay.  The document with the largest id keeps its copies.  Rows
    with equal ids are one document; those without an id stay whole and do not count.
    ``dropped_column`` is added, or replaced, with the number of lines taken out.  A null
    text stays null.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    folder = run_dir(spark, "repeated_lines")
    suspected_lines(rows, min_chars, filter_bits).write.parquet(posixpath.join(folder, "suspects"))
    suspects = spark.read.parquet(posixpath.join(folder, "suspects"))
    (
        suspects.groupBy("key")
        .agg(F.count_distinct("id").alias("n_documents"), F.max("id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .write.parquet(posixpath.join(folder, "shared"))
    )
    # Written first, so that a line of very many documents can be split over tasks in the join.
    shared = spark.read.parquet(posixpath.join(folder, "shared"))
    if has_at_most(shared, DEFAULT_BROADCAST_ROWS):
        shared = F.broadcast(shared)
    drops = (
        suspects.join(shared, "key").where(F.col("id") < F.col("keeper"))
        .groupBy("id").agg(F.collect_set("key").alias("keys"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pa.RecordBatch.from_struct_array(batch.column("row"))
            at = row.schema.get_field_index(text_column)
            texts, counts = row.column(at).to_pylist(), []
            for i, keys in enumerate(batch.column("keys").to_pylist()):
                counts.append(0)
                if keys and texts[i] is not None:
                    gone, lines = set(keys), texts[i].split("\n")
                    kept = [line for line, key in zip(lines, line_keys(texts[i], min_chars), strict=True)
                            if key not in gone]
                    texts[i], counts[i] = "\n".join(kept), len(lines) - len(kept)
            row = row.set_column(at, row.schema.field(at), pa.array(texts, row.schema.field(at).type))
            at = row.schema.get_field_index(dropped_column)
            yield row.set_column(at, row.schema.field(at), pa.array(counts, pa.int64()))

    whole = documents.withColumn(dropped_column, F.lit(0).cast("long"))
    marked = whole.select(F.col(id_column).alias("id"), F.struct("*").alias("row")).join(drops, "id", "left")
    return marked.select("row", "keys").mapInArrow(cut, whole.schema)


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those dropped as repeats, and a digest of the remaining text."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.size(F.split("text", "\n", -1)).cast("long")
    return drop_repeated_lines(documents.withColumn("n_lines", lines)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
