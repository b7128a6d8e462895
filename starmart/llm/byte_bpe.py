"""Byte-level BPE: texts to token ids and back, by DuckDB queries inside each task.

Encoding starts with a row per byte of each distinct piece.  A recursive query
joins neighbouring rows to the merge table and contracts each piece's leftmost
pair of least rank, until no pair is left that merges.  Decoding joins ids to the
vocabulary and puts the bytes together in order.

Ids are binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import arrow
from starmart.llm.pieces import PieceEncoder, encoded
from starmart.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pieces of more bytes contract all occurrences of their least pair at once, which
# gives the same ids in fewer steps: what merges first inside a token does so anywhere.
SHORT_PIECE = 32

_ENCODE_SHORT = """
WITH RECURSIVE parts(piece, step, pos, token) AS (
    SELECT piece, 0, pos, token FROM bytes
    UNION ALL (
        WITH neighbours AS (
            SELECT piece, pos, token, lead(token) OVER w AS after, lead(pos) OVER w AS next
            FROM parts WINDOW w AS (PARTITION BY piece ORDER BY pos)
        ),
        best AS (
            SELECT piece, min(merged << 32 | pos) AS pick, arg_min(next, merged << 32 | pos) AS gone
            FROM neighbours JOIN merges ON pair = (token << 32 | after)
            GROUP BY piece
        )
        SELECT piece, step + 1, pos, CASE WHEN pos = pick & 4294967295 THEN pick >> 32 ELSE token END
        FROM parts JOIN best USING (piece)
        WHERE pos <> gone
    )
)
SELECT piece, token
FROM parts JOIN (SELECT piece, max(step) AS step FROM parts GROUP BY piece) USING (piece, step)
ORDER BY pos
"""

# Of a run of overlapping equal pairs (aaaa), every other one is contracted.
_ENCODE_LONG = """
WITH RECURSIVE parts(piece, step, pos, token) AS (
    SELECT piece, 0, pos, token FROM bytes
    UNION ALL (
        WITH neighbours AS (
            SELECT *, lead(token) OVER w AS after, row_number() OVER w AS place
            FROM parts WINDOW w AS (PARTITION BY piece ORDER BY pos)
        ),
        ranked AS (
            SELECT neighbours.*, merged, min(merged) OVER (PARTITION BY piece) AS least
            FROM neighbours LEFT JOIN merges ON pair = (token << 32 | after)
        ),
        runs AS (
            SELECT *, (place - coalesce(max(CASE WHEN merged = least THEN NULL ELSE place END)
                OVER (PARTITION BY piece ORDER BY pos), 0)) % 2 = 1 AS pick
            FROM ranked WHERE least IS NOT NULL
        ),
        picked AS (
            SELECT *, lag(pick, 1, false) OVER (PARTITION BY piece ORDER BY pos) AS gone FROM runs
        )
        SELECT piece, step + 1, pos, CASE WHEN pick THEN merged ELSE token END
        FROM picked WHERE NOT gone
    )
)
SELECT piece, token FROM parts QUALIFY step = max(step) OVER (PARTITION BY piece) ORDER BY pos
"""

_DECODE = """
SELECT text, string_agg(chars, '') AS chars
FROM (SELECT text, chars FROM ids JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> bytes:
    """A rank file: per line a token's bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


def _ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}


def _database() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})


class BpeQueries:
    """Encodes lists of pieces by a vocabulary's ranks."""

    def __init__(self, lines: bytes):
        ranks = _ranks(lines)
        merges = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        pairs, merged = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        self.database = _database()
        self.database.register("all_merges", pa.table({"pair": pairs, "merged": merged}))
        self.database.execute("CREATE TABLE merges AS SELECT * FROM all_merges")
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _contract(self, pieces: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        rows = pa.table({"piece": piece, "pos": np.arange(len(data)), "token": self.single[data]})
        self.database.register("bytes", rows)
        found = self.database.sql(query).to_arrow_table()
        sizes = np.bincount(found["piece"].to_numpy(), minlength=len(pieces))
        return found["token"].to_numpy(), sizes

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        short = np.fromiter((len(p) <= SHORT_PIECE for p in pieces), bool, len(pieces))
        if short.all():
            return self._contract(pieces, _ENCODE_SHORT)
        sizes, parts = np.zeros(len(pieces), np.int64), {}
        for kind, query in ((True, _ENCODE_SHORT), (False, _ENCODE_LONG)):
            at = np.flatnonzero(short == kind)
            if len(at):
                ids, sizes[at] = self._contract([pieces[k] for k in at], query)
                parts |= zip(at.tolist(), np.split(ids, np.cumsum(sizes[at])[:-1]), strict=True)
        return np.concatenate([parts[k] for k in range(len(pieces))]), sizes


def encode_texts(
    documents: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "ids"
) -> DataFrame:
    """The documents with the ids of their texts in place of the texts.

    ``ranks`` is the content of a rank file.  A null text has no ids, like an
    empty one.  A column already named ``ids_column`` is replaced.
    """
    others = [c for c in documents.columns if c not in (text_column, ids_column)]
    rows = documents.select(*others, F.col(text_column).alias(ids_column))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = BpeQueries(ranks)
        with closing(queries.database):
            for batch, ids, cuts in encoded(batches, ids_column, PieceEncoder(queries.encode)):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], arrow.binary(ids, cuts)], batch.schema.names
                )

    schema = T.StructType([*rows.schema[:-1], T.StructField(ids_column, T.BinaryType())])
    return rows.mapInArrow(encode, schema)


def decode_ids(
    tokens: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded"
) -> DataFrame:
    """The rows with the bytes that their ids stand for as a further column.

    Null or empty ids give no bytes; an id outside the vocabulary gives none
    either.  A column already named ``bytes_column`` is replaced.
    """
    kept = tokens.drop(bytes_column)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _ranks(ranks)
        with closing(_database()) as database:
            database.register("all_tokens", pa.table({
                "token": np.array(list(vocabulary.values()), np.uint32),
                "chars": [token.decode("latin-1") for token in vocabulary],  # a character per byte
            }))
            database.execute("CREATE TABLE vocabulary AS SELECT * FROM all_tokens")
            for batch in arrow.chunks(batches, ids_column):
                ids, cuts = arrow.flat(batch.column(batch.schema.get_field_index(ids_column)), np.uint32)
                text = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
                database.register("ids", pa.table({"text": text, "pos": np.arange(len(ids)), "token": ids}))
                found = database.sql(_DECODE).to_arrow_table()
                decoded = [b""] * batch.num_rows
                for k, chars in zip(found["text"].to_pylist(), found["chars"].to_pylist(), strict=True):
                    decoded[k] = chars.encode("latin-1")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, bytes_column]
                )

    return kept.mapInArrow(
        decode, T.StructType([*kept.schema, T.StructField(bytes_column, T.BinaryType())])
    )


def run_byte_bpe(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and bytes.

    ``tokenizers`` is the folder with the rank file, by default $TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return decode_ids(ids, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
