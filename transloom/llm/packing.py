"""Pack documents into training sequences of bounded length, in order.

A run of documents is one stream of token ids, and windows of at most ``size``
ids are cut from it. Cuts fall at the ends of documents, sentences or clauses; the
cost of a window is its padding, plus a penalty if its end cuts a document, higher
within a sentence. Dynamic programming finds the cheapest cuts of a run: a cut's best
predecessor is the smallest of a sliding window, kept in a monotone queue, so the
work is linear in the number of places where a cut may fall.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.llm.tokens import END_ID, encoder

#: Padding ids that it is worth not to cut a document after a sentence, after a clause, and anywhere else.
SENTENCE_END, CLAUSE_END, ANYWHERE = 8, 16, 64
#: Ids that are packed together; only the last sequence of a run may stay short for want of text.
RUN_IDS = 1 << 20


@lru_cache(maxsize=1)
def _cut_costs(path: str) -> np.ndarray:
    """What a cut after each id costs; -1 where none may fall."""
    vocabulary = encoder(path).tokenizer.get_vocab(with_added_tokens=True)
    costs = np.full(max(vocabulary.values()) + 1, -1, np.int32)
    for token, i in vocabulary.items():
        last = token.removesuffix("</w>")[-1:]
        costs[i] = SENTENCE_END if last in (".", "!", "?") else CLAUSE_END if last in (",", ";", ":", "|") else -1
    return costs


def cut_windows(places: list[int], costs: list[int], size: int) -> list[int]:
    """Cheapest cuts: positions from ``places`` (ascending, the last one closes the stream), at most ``size`` apart.

    ``costs`` are the penalties of a cut at each place. No two neighbouring places, nor 0 and the first, may be farther apart than ``size``.
    """
    places, costs = [0, *places], [0, *costs]
    before, best = [0] * len(places), 0
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # value and index, values rising
    for j in range(1, len(places)):
        end = places[j]
        while places[queue[0][1]] < end - size:
            queue.popleft()
        value, before[j] = queue[0]
        best = value + costs[j] + size  # cost so far + padding, plus this place, which the next window gains back
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def _cut_places(ids: np.ndarray, ends: np.ndarray, costs: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Where a stream may be cut, and at what cost."""
    cost = np.concatenate([[-1], costs[ids]])
    cost[ends] = 0
    places = np.flatnonzero(cost >= 0)
    starts = np.concatenate([[0], places[:-1]])
    for at in np.flatnonzero(places - starts > size):  # a clause that is longer than a sequence
        cost[starts[at] + size:places[at]:size] = ANYWHERE
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``size`` ids.

    Documents keep the order in which they are stored. Each ends with id 1; a null or empty text is that id alone.
    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset`` per piece:
    the concatenated pieces of a sequence in order of ``offset`` are its ids, to be padded to ``size``. Sequences never
    mix rows of two input partitions. Rows that share a ``doc_id``, or have none, are packed as documents of their own.
    """
    end = np.array([END_ID], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        keys, run, total = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            flat = b"".join(run)
            ids, ends = np.frombuffer(flat, "<u4"), np.cumsum([len(r) // 4 for r in run])
            cuts = np.array(cut_windows(*_cut_places(ids, ends, _cut_costs(vocabulary), size), size))
            stops = np.union1d(cuts, ends)
            starts = np.concatenate([[0], stops[:-1]])
            doc, window = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            opened, begun = np.concatenate([[0], ends])[doc], np.concatenate([[0], cuts])[window]
            out = pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in doc], pa.int64()), pa.array(starts - opened), pa.array(stops - starts),
                pa.array([flat[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
                pa.array(ends[doc] - opened), pa.array(sequence + window), pa.array(starts - begun)], names)
            sequence += len(cuts)
            return out

        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                for key, ids in zip(part.column("doc_id").to_pylist(), encoder(vocabulary)(part.column("text"))):
                    keys.append(key)
                    run.append(ids + end)
                    total += len(ids) // 4 + 1
                    if total >= RUN_IDS:
                        yield packed()
                        keys, run, total = [], [], 0
        if run:
            yield packed()
        encoder(vocabulary).forget()

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
