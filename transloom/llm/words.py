"""Words, hashes and shingles of whole Arrow text columns, computed with numpy.

A text column is handled as the flat UTF-8 bytes that Arrow already holds, in
slices of about a megabyte, so memory stays bounded whatever the batch size and
no Python string is made per word. A word's 64-bit hash is the difference of two
prefix sums of a polynomial over its (lower-cased) bytes, divided by the power at
its start; odd multipliers are invertible modulo 2^64, so equal words hash alike
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = 0xD6E8FEB86659FD93
_SLICE_BYTES = 1 << 20


def word_table(separators: bytes) -> np.ndarray:
    """Byte values for hashing: 0 for separators, else the byte with A-Z lower-cased, plus 1."""
    table = np.arange(1, 257, dtype=U64)
    table[ord("A") + 0:ord("Z") + 1] += U64(32)
    table[list(separators)] = 0
    return table


#: Words are runs without white space.
SPACED = word_table(b" \t\n\x0b\x0c\r")
#: Words are runs of letters, digits and bytes of non-ASCII characters.
ALPHANUMERIC = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hashes' base ('up') or of its inverse ('down')."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, _SLICE_BYTES + 1), _BASE if which == "up" else _BASE_INVERSE, U64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=U64)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def text_slices(column: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of whole texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield low, high, flat[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def lower_latin(data: np.ndarray) -> np.ndarray:
    """The bytes with the accented capitals of western European languages lower-cased (A-Z is left to the word table)."""
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] <= 0x9E) & (data[after] != 0x97)]
    if len(after):
        data = data.copy()
        data[after] += 0x20
    return data


class Words(NamedTuple):
    """Words of a run of texts: hash and byte range of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word (all of a shorter word)."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * power("down", len(self.sums))[self.starts] ^ U64(size))


def words_of(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """All words of the texts whose bytes are ``data``; no word crosses two texts."""
    values = table[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[full] = inside[full]
    last[full[1:] - 1] = inside[full[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(values * power("up", len(data)), dtype=U64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * power("down", len(sums))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), sums)


def shingles_of(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words: ``(hashes, word positions, offsets by text)``.

    A text with fewer words, but at least one, has its whole sequence as its one shingle.
    """
    n = len(hashes)
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    factors = [U64(pow(_SHINGLE_BASE, j + 1, 1 << 64)) for j in range(size)]
    total = np.zeros(n, U64)
    for j, factor in enumerate(factors):
        total += padded[j:j + n] * factor
    counts = np.diff(offsets)
    end_of = np.repeat(offsets[1:], counts)
    keep = np.arange(n) + size <= end_of
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        at = offsets[short]
        total[at] = 0
        for j, factor in enumerate(factors):
            total[at] += np.where(j < counts[short], padded[at + j] * factor, U64(0))
        total[at] ^= counts[short].astype(U64)
        keep[at] = True
    places = np.flatnonzero(keep)
    return mix(total[places]), places, np.searchsorted(places, offsets)
