"""Words of UTF-8 texts, hashed for whole batches at once.

A word is a run of ASCII letters, digits and characters outside ASCII; A to Z
count as a to z.
"""

from __future__ import annotations

import numpy as np

# Every byte, with A to Z as a to z and what separates words as a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
# The same characters as a regular expression of Spark SQL; a text without a match has no word.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLDED = np.frombuffer(WORD_BYTES, np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 1 to ``size``, modulo 2 to the 64."""
    step = 1024
    low = np.cumprod(np.full(step, base, np.uint64))
    high = np.cumprod(np.full(size // step + 1, low[-1])) * np.uint64(pow(int(low[-1]), -1, 1 << 64))
    return np.multiply.outer(high, low).ravel()[:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; equal bytes give equal hashes."""
    size = len(data)
    powers = _powers(_BASE, size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    back = _powers(_INVERSE, size + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where the words of each text begin (n + 1 offsets)."""
    folded = _FOLDED[data]
    inside = folded != 32
    first = np.zeros(len(data) + 1, bool)
    first[cuts] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return span_hashes(folded, starts, ends), np.searchsorted(starts, cuts)
