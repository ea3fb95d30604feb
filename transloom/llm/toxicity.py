"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over terms that labelled rows tie to toxic texts: whole
words and word beginnings, chosen by a likelihood-ratio test over the labelled
rows, with inverse document frequencies counted over all documents. All other
words of a text share one background term, so a long text isn't judged by a
single word; the chosen terms together also count as one common term, so texts
that use different ones of them are still near each other. The examples' vectors stand in an inverted index cut into blocks that
hold the largest weight of each term; blocks are visited by falling upper bound
until none can improve the nearest ``NEIGHBOURS``, so the neighbours are exact.
They vote with their cosines as weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.llm.rows import per_text
from transloom.llm.words import ALPHANUMERIC, distinct, text_slices, words_of

#: Most labelled examples in the index, and most terms.
MAX_EXAMPLES, MAX_TERMS = 8192, 16384
#: Labelled rows, about, that a model is learned from; where there are more, a hash of their ids chooses.
MAX_LABELLED = 1 << 17
NEIGHBOURS, BLOCK = 15, 32
#: Score from which a text is taken for toxic.
REJECT = 0.7
#: Least likelihood ratio (G squared) and least lead of a term's rate in toxic texts over that in others.
MIN_EVIDENCE, MIN_LEAD = 24.0, 20.0
#: Bytes in the beginnings of words, which stand for stems with changing ends.
_BEGINNINGS = (4, 6)


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Term hashes and number of words of each text."""
    for low, high, data, offsets in text_slices(column):
        words = words_of(data, offsets, ALPHANUMERIC)
        terms = [words.hashes, *map(words.prefixes, _BEGINNINGS)]
        for i in range(high - low):
            a, b = words.offsets[i], words.offsets[i + 1]
            yield np.concatenate([t[a:b] for t in terms]).view(np.int64), int(b - a)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            toxic = part.column("label").to_numpy(zero_copy_only=False) == 1
            own = [distinct(t) for t, _ in _terms(part.column("text"))]
            terms, at = np.unique(np.concatenate(own), return_inverse=True)
            of = np.repeat(toxic, [len(t) for t in own])
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(at[of], minlength=len(terms))),
                                              pa.array(np.bincount(at, minlength=len(terms)))], ["term", "toxic", "n"])


@dataclass
class Vocabulary:
    """Chosen terms in ascending order of their hashes, and a bitmap that rules most other words out."""

    terms: np.ndarray
    idf: np.ndarray

    def __post_init__(self):
        self.seen = np.zeros(1 << 18, bool)
        self.seen[self.terms & 0x3FFFF] = True

    def found(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Places of the terms in each text, how often they occur, and the number of words."""
        for terms, n in _terms(column):
            terms = terms[self.seen[terms & 0x3FFFF]]
            at = np.searchsorted(self.terms, terms)
            at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms] if len(self.terms) else at[:0]
            places, times = np.unique(at, return_counts=True)
            yield places, times, n

    def vector(self, places: np.ndarray, times: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Unit vector: the terms, then what they have in common, and the background last."""
        common = (1 + np.log(times.sum())) * float(np.median(self.idf)) if len(times) else 0.0
        weights = np.concatenate([(1 + np.log(times)) * self.idf[places], [common, 1 + np.log1p(n)]])
        return np.append(places, [len(self.terms), len(self.terms) + 1]), weights / np.sqrt(np.sum(weights * weights))


class Examples:
    """Inverted index of labelled vectors in blocks, with the largest weight of each term in each block."""

    def __init__(self, ids: list[int], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Vectors that share their strongest term stand together, which makes the bounds of blocks tight.
        order = sorted(range(len(ids)), key=lambda i: (len(vectors[i][0]) > 2, int(vectors[i][0][np.argmax(vectors[i][1])]), -vectors[i][1].max(), ids[i]))
        self.ids, self.labels = np.array([ids[i] for i in order], np.int64), np.array([labels[i] for i in order], float)
        self.blocks = -(-len(order) // BLOCK)
        self.most = np.zeros((n_terms, self.blocks), np.float32)
        postings: dict[tuple[int, int], list] = {}
        for row, i in enumerate(order):
            for term, weight in zip(*vectors[i]):
                postings.setdefault((int(term), row // BLOCK), []).append((row % BLOCK, weight))
                # Rounded up, so that a bound is never too low.
                self.most[term, row // BLOCK] = max(self.most[term, row // BLOCK], np.nextafter(np.float32(weight), np.float32(2)))
        self.postings = {key: tuple(map(np.array, zip(*own))) for key, own in postings.items()}
        self.rate = float(self.labels.mean()) if len(order) else 0.0

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples, nearest first; exact."""
        bounds = weights @ self.most[terms]
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if len(rows) == NEIGHBOURS and bounds[block] <= cosines[-1]:
                break
            own = np.zeros(min(BLOCK, len(self.ids) - block * BLOCK))
            for term, weight in zip(terms, weights):
                if (posting := self.postings.get((int(term), int(block)))) is not None:
                    own[posting[0]] += weight * posting[1]
            rows, cosines = np.append(rows, block * BLOCK + np.arange(len(own))), np.append(cosines, own)
            best = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def vote(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[int]]:
        """Score and the ids of the three nearest examples. One vote at the overall rate keeps scores off 0 and 1."""
        rows, cosines = self.nearest(terms, weights)
        trust = cosines ** 4
        return float((trust @ self.labels[rows] + self.rate) / (trust.sum() + 1)), self.ids[rows[:3]].tolist()


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    examples: Examples

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        scores, evidence = [], []
        plain: dict[int, tuple[float, list[int]]] = {}
        for places, times, n in self.vocabulary.found(column):
            if len(places):
                score, ids = self.examples.vote(*self.vocabulary.vector(places, times, n))
            else:  # the background alone: the same vector for all such texts
                if 0 not in plain:
                    plain[0] = self.examples.vote(*self.vocabulary.vector(places, times, n))
                score, ids = plain[0]
            scores.append(score)
            evidence.append(ids)
        return [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, text, label`` of about ``most`` rows of ``labels`` (``doc_id, label``, one row per document), or of all if there are fewer.

    The rows are chosen before they meet ``docs``, so their number is bounded and no text is shuffled to find them.
    """
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_toxicity(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Model from ``labelled`` (``doc_id, text, label`` with label 1 for toxic), with term statistics over all ``docs``.

    Rows without a label are left out; null texts count as empty. Without any toxic example every score is 0.
    """
    known = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    totals = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    n, toxic = totals[0], totals[1]
    counts = known.mapInArrow(_term_counts, "term long, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("n").alias("m"))
    a, m = F.col("a").cast("double"), F.col("m").cast("double")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share, rest = toxic / max(n, 1), (n - toxic) / max(n, 1)
    evidence = 2 * (part(a, m * share) + part(m - a, m * rest))
    lead = ((a + 0.5) / (toxic + 1)) / ((m - a + 0.5) / (n - toxic + 1))
    chosen = counts.where("a >= 3").where((evidence >= MIN_EVIDENCE) & (lead >= MIN_LEAD)).orderBy(evidence.desc(), "term").limit(MAX_TERMS)
    terms = np.sort(np.array([row.term for row in chosen.select("term").collect()], np.int64))
    draft = Vocabulary(terms, np.ones(len(terms)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for places, _, _ in draft.found(batch.column("text")):
                total[places] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], rows))], ["place", "n"])

    seen = dict(docs.select("text").mapInArrow(frequencies, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    idf = np.log((seen.get(-1, 0) + 1) / np.array([seen.get(i, 0) + 1 for i in range(len(terms))], float)) if len(terms) else np.zeros(0)
    vocabulary = Vocabulary(terms, np.maximum(idf, 0.1))

    def features(column: pa.Array) -> list[pa.Array]:
        found = list(vocabulary.found(column))
        return [pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.int64())), pa.array([f[2] for f in found], pa.int64())]

    sample = known.orderBy(F.xxhash64("doc_id", "text"), "doc_id").limit(MAX_EXAMPLES) if n > MAX_EXAMPLES else known
    if n > MAX_EXAMPLES:  # a threshold on the hash leaves little more than the sample to sort
        near = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * MAX_EXAMPLES / n)
        sample = known.where(near)
    rows = per_text(sample, features, "places array<long>, times array<long>, n_words long", ["doc_id", "label"]).select("row.*", "places", "times", "n_words").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id or 0))
    vectors = [vocabulary.vector(np.array(r.places, np.int64), np.array(r.times, np.int64), r.n_words) for r in rows]
    return ToxicityModel(vocabulary, Examples([r.doc_id if r.doc_id is not None else -1 for r in rows], [r.label for r in rows], vectors, len(terms) + 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``), ``score`` from 0 to 1 and ``evidence`` (ids of the nearest examples) of every row.

    Null and empty texts have the background term alone, like texts without any toxic term.
    """
    return per_text(docs, model, "score double, evidence array<long>", keep)
