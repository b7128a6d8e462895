"""Byte-level BPE split of texts into pieces, for whole batches at once.

The split pattern is that of GPT-2 style vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A piece never depends on what surrounds it, so each distinct piece is encoded
once and its ids are put together again for every text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from starmart.llm import arrow
from starmart.llm.words import span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
# Characters with the White_Space property.
_SPACES = frozenset(
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_CONTRACTED = ("s", "t", "re", "ve", "m", "ll", "d")
# Distinct pieces kept between chunks.
KEPT_PIECES = 600_000
NEW_PIECES = 10_000  # encoded at once


def _kind(code: int) -> int:
    char = chr(code)
    if char in _SPACES:
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], OTHER)


_ASCII_KINDS = np.array([_kind(c) for c in range(128)], np.uint8)


def _code_points(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Code point of each UTF-8 character that begins at a position in ``first``."""
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    lead = padded[first]
    codes = lead.copy()
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        wide = np.flatnonzero((lead >= low) & (lead < (low + 0x20 if size == 2 else low + 0x10)))
        code = lead[wide] & mask
        for k in range(1, size):
            code = code << 6 | padded[first[wide] + k] & 0x3F
        codes[wide] = code
    return codes


def split_pieces(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of all texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    codes = _code_points(data, first)
    kinds = _ASCII_KINDS[np.minimum(codes, 127)]
    wide = np.flatnonzero(codes > 127)
    if len(wide):
        used = np.flatnonzero(np.bincount(codes[wide]))
        table = np.zeros(used[-1] + 1, np.uint8)
        table[used] = [_kind(c) for c in used.tolist()]
        kinds[wide] = table[codes[wide]]
    n = len(first)
    opens = np.zeros(n + 1, bool)  # first characters of texts
    opens[np.searchsorted(first, cuts)] = True
    begins = opens[:n].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # White space before something else leaves its last character to it.
    before = np.flatnonzero(begins & ~opens[:n] & (kinds != SPACE))
    before = before[kinds[before - 1] == SPACE]
    begins[before - 1] = True
    begins[before[codes[before - 1] == 32]] = False
    # An apostrophe that begins a piece takes the letters of a contraction with it.
    marks = np.flatnonzero(begins & (codes == 39))
    marks = marks[marks + 1 < n]
    marks = marks[(kinds[marks + 1] == LETTER) & ~opens[marks + 1]]
    padded = np.concatenate((codes, [0, 0]))
    closed = np.concatenate((opens, [True]))
    for end in _CONTRACTED:
        same = padded[marks + 1] == ord(end[0])
        if len(end) == 2:
            same &= (padded[marks + 2] == ord(end[1])) & ~closed[marks + 2]
        at = marks[same]
        begins[at + 1] = False
        after = at + 1 + len(end)
        after = after[after < n]
        begins[after[kinds[after] == LETTER]] = True
    return first[begins]


class PieceEncoder:
    """Ids of texts, by a function that encodes a list of distinct pieces."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode  # gives all ids in a row, and how many each piece has
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of all known pieces, sorted
        self.places = np.zeros(0, np.int64)  # where each of them stands in starts and sizes
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, sizes = self.encode(pieces)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, len(self.starts) + order)
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
        self.starts = np.concatenate((self.starts, starts))
        self.sizes = np.concatenate((self.sizes, sizes))

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (n + 1 offsets)."""
        data, cuts = arrow.flat(column)
        starts = split_pieces(data, cuts)
        ends = np.concatenate((starts[1:], [len(data)])).astype(np.int64)[: len(starts)]
        back, hashes = pd.factorize(span_hashes(data, starts, ends))
        at = np.zeros(len(hashes), np.int64)
        at[back[::-1]] = np.arange(len(back))[::-1]
        if len(self.hashes) > KEPT_PIECES:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        whole = data.tobytes() if len(new) else b""
        for k in range(0, len(new), NEW_PIECES):
            some = new[k : k + NEW_PIECES]
            spans = zip(starts[at[some]].tolist(), ends[at[some]].tolist(), strict=True)
            self._learn(hashes[some], [whole[a:b] for a, b in spans])
        index = self.places[np.searchsorted(self.hashes, hashes)][back]
        sizes = self.sizes[index]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[index] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, cuts)]


def encoded(
    batches: Iterable[pa.RecordBatch], column: str, encoder: PieceEncoder
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the ids of their texts and the texts' offsets in them."""
    for batch in arrow.chunks(batches, column):
        yield batch, *encoder.texts(batch.column(column))
