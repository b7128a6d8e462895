"""Flat files of token ids for training, with an index of where documents begin.

Each partition of the documents, sorted by id, becomes a file of unsigned
16-bit ids (32-bit for larger vocabularies), a file of 64-bit offsets (one more
than documents) and one of document ids.  Where a partition begins in the whole
corpus is the sum of the partitions before it.  ``parts`` in the same folder
lists the files of the tasks that count, so files of lost or repeated tasks are
never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.context import run_dir
from starmart.llm import arrow
from starmart.llm.pieces import PieceEncoder, encoded
from starmart.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0  # closes every document


def piece_tokenizer(definition: str):
    """Encodes lists of pieces with a byte-level BPE tokenizer, given as JSON."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a character stands for a byte
    widths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # One sequence of ready pieces; where the bytes of each end shows which ids are its own.
        words = [p.decode() for p in pieces]
        found = tokenizer.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found[0].ids, np.uint32)
        ends = np.searchsorted(np.cumsum(widths[ids]), np.cumsum(list(map(len, pieces))), side="right")
        return ids, np.diff(ends, prepend=0)

    return encode


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(
    documents: DataFrame,
    definition: str,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = END_ID,
) -> None:
    """Write the texts' ids to ``folder``, a new folder that all executors reach.

    Documents are in ascending order of their integer ids, null first; rows with
    equal ids are ordered by their texts.  Each document's ids are followed by
    ``end_id``; a null or empty text has only that.
    """
    size = Tokenizer.from_str(definition).get_vocab_size()
    kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        encoder, files = PieceEncoder(piece_tokenizer(definition)), {}
        n_docs = n_tokens = 0
        system, path = _place(folder)
        for batch, ids, cuts in encoded(batches, "text", encoder):
            if not files:
                system.create_dir(path)
                files = {x: system.open_output_stream(f"{path}/{name}.{x}")
                         for x in ("tokens", "offsets", "documents")}
                files["offsets"].write(np.zeros(1, "<u8").tobytes())
            closed = np.insert(ids, cuts[1:], end_id)
            ends = cuts[1:] + np.arange(1, batch.num_rows + 1) + n_tokens
            files["tokens"].write(closed.astype(kind).tobytes())
            files["offsets"].write(ends.astype("<u8").tobytes())
            files["documents"].write(batch.column("id").fill_null(_NO_ID).to_numpy().tobytes())
            n_docs, n_tokens = n_docs + batch.num_rows, int(ends[-1])
        for file in files.values():
            file.close()
        if n_docs:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    order = ["id", F.xxhash64("text")]
    parts = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(write, "part long, name string, n_docs long, n_tokens long")
        .collect()  # a row per partition
    )
    parts.sort(key=lambda x: x.part)
    starts = accumulate((x.n_tokens for x in parts), initial=0)
    rows = [(x.name, start, kind.itemsize) for x, start in zip(parts, starts, strict=False)]
    documents.sparkSession.createDataFrame(rows, "name string, start long, id_bytes int").write.parquet(
        f"{folder}/parts"
    )


_NO_ID = np.iinfo(np.int64).min  # stands for a null document id


def _mapped(system: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it) and ids.

    ids is a binary column of little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _place(folder)
        for row in (x for batch in batches for x in batch.to_pylist()):
            tokens, offsets, documents = (
                _mapped(system, f"{path}/{row['name']}.{x}", kind)
                for x, kind in (("tokens", f"<u{row['id_bytes']}"), ("offsets", "<u8"), ("documents", "<i8"))
            )
            at = 0
            while at < len(documents):
                end = int(np.searchsorted(offsets, offsets[at] + np.uint64(1 << 20), side="right")) - 1
                end = min(max(end, at + 1), len(documents))
                cuts = offsets[at : end + 1].astype(np.int64)
                ids = tokens[cuts[0] : cuts[-1]].astype("<u4")
                known = documents[at:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known, mask=known == _NO_ID), pa.array(row["start"] + cuts[:-1]),
                     arrow.binary(ids, cuts - cuts[0])],
                    ["doc_id", "start", "ids"],
                )
                at = end

    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(parts.count(), 1), "name").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def run_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document written to token files and read back, with a checksum of its ids.

    ``tokenizers`` is the folder with the tokenizer's file, by default $TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    out = run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), definition, out)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
