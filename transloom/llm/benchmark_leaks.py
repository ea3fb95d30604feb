"""Benchmark passages in documents, found by SimHash windows and exact checks.

Each document is read in windows of as many words as a benchmark item has. A
window that can still reach the similarity, judged by how many of its shingles
occur in any item, gets a 128-bit SimHash. An index over the 16 bytes of the
items' fingerprints finds every item within ``RADIUS`` bits: two fingerprints
that differ in at most 31 bits have a byte that differs in at most one. What it
finds is compared exactly: shingles weigh as often as they occur, and the
similarity is the shared weight over the weight of both together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.llm.rows import per_text
from transloom.llm.words import ALPHANUMERIC, U64, lower_latin, mix, shingles_of, text_slices, words_of

RADIUS = 31
#: Items that one pass over the documents takes; a larger benchmark takes several passes.
ITEMS_A_PASS = 16384
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """128 bits of each shingle."""
    both = np.stack([shingles, mix(shingles ^ U64(0xA0761D6478BD642F))], axis=1)
    return np.unpackbits(both.view(np.uint8), axis=1)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    (x, m), (y, n) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(m[i], n[j]).sum())
    return shared / (len(a) + len(b) - shared)


class ItemIndex:
    """Fingerprints of benchmark items by size, with a table per fingerprint byte of the items near each value."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, similarity: float):
        self.words, self.least = shingle_words, similarity
        self.ids, self.shingles = [], []
        for low, high, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
            words = words_of(lower_latin(data), offsets, ALPHANUMERIC)
            values, _, cuts = shingles_of(words.hashes, words.offsets, shingle_words)
            for i in range(high - low):
                if cuts[i] < cuts[i + 1]:
                    self.ids.append(items[low + i][0])
                    self.shingles.append(values[cuts[i]:cuts[i + 1]])
        self.known = np.unique(np.concatenate(self.shingles)) if self.ids else np.zeros(0, U64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.known & U64(0xFFFFF)] = True
        sizes = np.array([len(s) for s in self.shingles], np.int64)
        prints = np.array([np.packbits(2 * _bits(s).sum(0, dtype=np.int64) > len(s)) for s in self.shingles], np.uint8).reshape(-1, 16)
        self.sizes = {}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            near = _ONES[np.arange(256)[:, None, None] ^ prints[own][None]] <= 1  # value, item, byte
            self.sizes[int(size)] = own, prints[own], near

    @staticmethod
    def _sums(shingles: np.ndarray) -> np.ndarray:
        """Sums of the shingles' bits before each place."""
        return np.concatenate([np.zeros((1, 128), np.int32), np.cumsum(_bits(shingles), axis=0, dtype=np.int32)])

    def _hits(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        hit = self.seen[shingles & U64(0xFFFFF)]
        at = np.flatnonzero(hit)
        if len(at):
            own = np.searchsorted(self.known, shingles[at])
            hit[at] = self.known[np.minimum(own, len(self.known) - 1)] == shingles[at]
        return hit

    def search(self, shingles: np.ndarray, hit: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Best similarity, first shingle and number of shingles for each item found in a document."""
        found: dict[int, tuple[float, int, int]] = {}
        total = np.concatenate([[0], np.cumsum(hit)])
        windows = []
        for size in self.sizes:
            width = min(size, len(shingles))
            starts = np.flatnonzero(total[width:] - total[:-width] >= self.least * size)
            windows += [(size, width, part) for part in np.split(starts, range(512, len(starts), 512)) if len(part)]
        if not windows:
            return {}
        # Sums of bits from the first window on: a window's own are the difference of two.
        first, last = min(part[0] for _, _, part in windows), max(part[-1] + width for _, width, part in windows)
        near = last - first <= 1 << 16
        sums = self._sums(shingles[first:last]) if near else None
        for size, width, part in windows:
            own, prints, tables = self.sizes[size]
            base = first if near else part[0]
            if not near and part[-1] + width - part[0] > 1 << 16:
                weight = np.stack([_bits(shingles[p:p + width]).sum(0, dtype=np.int32) for p in part])
            else:
                bits = sums if near else self._sums(shingles[part[0]:part[-1] + width])
                weight = bits[part - base + width] - bits[part - base]
            marks = np.packbits(2 * weight > width, axis=1)
            close = np.zeros((len(part), len(own)), bool)
            for byte in range(16):
                close |= tables[marks[:, byte], :, byte]
            at, items = np.nonzero(close)
            within = _ONES[marks[at] ^ prints[items]].sum(axis=1) <= RADIUS
            for w, item in zip(at[within], own[items[within]]):
                alike = _similarity(shingles[part[w]:part[w] + width], self.shingles[item])
                if alike >= self.least and alike > found.get(item, (0.0,))[0]:
                    found[item] = alike, int(part[w]), width
        return {self.ids[i]: match for i, match in found.items()}

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        out = []
        for low, high, data, offsets in text_slices(column):
            words = words_of(lower_latin(data), offsets, ALPHANUMERIC)
            values, _, cuts = shingles_of(words.hashes, words.offsets, self.words)
            hits = self._hits(values)
            touched = np.diff(np.concatenate([[0], np.cumsum(hits)])[cuts]) > 0
            for i in range(high - low):
                own = slice(cuts[i], cuts[i + 1])
                matches = self.search(values[own], hits[own]) if touched[i] else {}
                out.append([{"item_id": item, "similarity": s, "first_word": p, "last_word": min(p + n + self.words - 2, int(np.diff(words.offsets[i:i + 2])[0]) - 1)}
                            for item, (s, p, n) in sorted(matches.items())])
        return [pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])))]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``row`` (the columns ``keep``) and ``leaks``: the benchmark items found in each document, with their best places.

    Words are runs of letters and digits; Latin letters are lower-cased. Each leak has ``item_id, similarity, first_word, last_word``.
    ``benchmark`` has ``item_id`` and ``text``; null or empty items are never found, and an item shorter than a shingle
    is found only in a document of just its words. Null and empty documents have no leaks; repeated rows have the same.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = -(-items.count() // ITEMS_A_PASS) or 1
    kind = "leaks array<struct<item_id: long, similarity: double, first_word: long, last_word: long>>"
    keep = docs.columns if keep is None else keep
    out = None
    for k in range(passes):
        own = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        index = ItemIndex(sorted((r.item_id, r.text) for r in own.collect()), shingle_words, similarity)
        if out is None:
            out = per_text(docs, index, kind, keep if passes == 1 else list(dict.fromkeys([*keep, "text"])))
        else:
            earlier = out.select(F.struct("row", "leaks").alias("so_far"), F.col("row.text").alias("text"))
            out = per_text(earlier, index, kind, ["so_far"]).select("row.so_far.row", F.concat("row.so_far.leaks", "leaks").alias("leaks"))
    return out.select(F.struct(*[F.col(f"row.`{c}`") for c in keep]).alias("row"), "leaks")
