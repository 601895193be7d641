"""Vectorised hashes over the UTF-8 bytes of many texts at once.

The functions take the bytes of a batch of texts laid end to end, as Arrow
stores them, and never build a Python object per word or character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers, so that products modulo 2**64 lose nothing.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)

#: Texts are hashed in groups of about this many bytes, to bound memory.
GROUP_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Digits, ASCII letters and every byte of a non-ASCII character.
IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``STEP**i`` and its inverse modulo 2**64, for ``i < n``."""
    if len(_powers[0]) < n:
        size = max(n, GROUP_BYTES * 2)
        inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
        for i, base in enumerate((STEP, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the offset at which each starts
    (one more offset than texts).  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class SpanHash:
    """Hashes of any spans of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * power[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` bytes."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and the index of its text, in order.

    A word is a run of digits, ASCII letters and non-ASCII characters; ASCII
    letters count in lower case.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    text = np.searchsorted(offsets, start, "right") - 1
    return SpanHash(LOWER[data])(start, end), text


def shingles(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``n`` words and the index of its text.  A text
    of fewer words, but not none, is one shingle."""
    if not len(words):
        return words, text
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(text)))
    left = np.repeat(first + count, count) - np.arange(len(text))  # words from here on
    total = np.zeros(len(words), np.uint64)
    for i in range(n):
        part = words[i:] * powers(n + 1)[0][i + 1]
        total[:len(part)] += np.where(left[:len(part)] > i, part, np.uint64(0))
    whole = left >= n
    whole[first] = True
    return mix(total[whole]), text[whole]


def occurrences(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Tell repeats of a value in one text apart: the j-th copy of a value
    gets the same new hash in every text, and different from its other copies."""
    order = np.argsort(mix(values + text.astype(np.uint64) * STEP), kind="stable")
    value, owner = values[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(values + nth * MIX)
