"""Secrets in texts: fixed patterns, and strings that look random to character models.

Two Markov models give the chance of each character after the one before it: one
of random strings, such as keys and tokens, one of ordinary identifiers and words.
In every long run of key characters, whole or in part, a string counts as a secret
if its log-likelihood ratio per character is high enough. Both models are trained
from labelled samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.llm.rows import per_text
from transloom.llm.words import text_slices

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters of the shortest string that is judged.
_SHORTEST = 20
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{_SHORTEST},}}")

_PLACES = np.full(128, 64, np.int64)
_PLACES[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]] = np.arange(64)
STATES = 65
_KEYS, _SIGNS, _JOINS = np.zeros((3, 256), bool)
_KEYS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_SIGNS[list(b":=")] = True
_JOINS[list(b"+/_=-")] = True
#: Least log-likelihood ratio per character (natural logarithm).
THRESHOLD = 0.5


def _pairs(value: str) -> np.ndarray:
    """Each character with the one before it, as one number."""
    at = _PLACES[np.minimum(np.frombuffer(value.encode("utf-32-le"), np.uint32), 127)]
    return at[:-1] * STATES + at[1:]


@dataclass
class MarkovRatio:
    """Log-likelihood ratio of character pairs: random strings over ordinary ones."""

    ratio: np.ndarray

    def random_strings(self, run: str, threshold: float) -> list[tuple[int, int]]:
        """``(start, end)`` of the strings in a run of key characters whose ratio per pair reaches ``threshold``.

        If the whole run doesn't, every ``_SHORTEST`` characters of it are judged as if they stood alone, so that a path or
        name before a key can't hide it. Signs that join words speak for neither model.
        """
        joins = _JOINS[np.frombuffer(run.encode(), np.uint8)]
        sums = np.concatenate([[0], np.cumsum(np.where(joins[1:] | joins[:-1], 0, self.ratio[_pairs(run)]))])
        last = _SHORTEST - 1
        if sums[-1] >= threshold * (len(run) - 1):
            return [(0, len(run))]
        high = np.flatnonzero(sums[last:] - sums[:-last] >= threshold * last)
        if not len(high):
            return []
        edges, found = np.concatenate([[-1], np.flatnonzero(joins), [len(run)]]), []
        whole_parts = lambda a, b: (int(edges[np.searchsorted(edges, a) - 1]) + 1, int(edges[np.searchsorted(edges, b, "right")]))
        gaps = np.flatnonzero(np.diff(high) > last)
        for low, top in zip(high[np.append(0, gaps + 1)], high[np.append(gaps, -1)] + last):
            # Without the ordinary characters at both ends, unless too little is left for a string of its own.
            a, b = whole_parts(low + last - np.argmin(sums[low:low + last + 1][::-1]), top - last + np.argmax(sums[top - last:top + 1]))
            if b - a < _SHORTEST:
                a, b = whole_parts(low, top)
                if sums[b - 1] - sums[a] < threshold * (b - a - 1):
                    continue
            if found and a <= found[-1][1]:
                a = found.pop()[0]
            found.append((a, b))
        return found


def _suspects(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of a run of texts, and for each text whether it holds ':' or '=', and a run of 20 key characters.

    Only these can hold a secret of any kind. A run may be reported for both texts that it seems to join.
    """
    for low, high, data, offsets in text_slices(column):
        signs, runs = np.zeros(high - low, bool), np.zeros(high - low, bool)
        signs[np.searchsorted(offsets, np.flatnonzero(_SIGNS[data]), "right") - 1] = True
        breaks = np.concatenate([[-1], np.flatnonzero(~_KEYS[data]), [len(data)]])
        long = np.flatnonzero(np.diff(breaks) > 20)
        for a, b in zip(np.searchsorted(offsets, breaks[long] + 1, "right") - 1, np.searchsorted(offsets, breaks[long + 1] - 1, "right")):
            runs[a:b] = True
        yield data, signs, runs


def fit_markov(docs: DataFrame) -> MarkovRatio:
    """Both models, counted over the whole texts of ``docs``.

    The samples are labelled by what stands before them: the values that the fixed patterns find are random strings, all
    other text is ordinary. Without any text both models are uniform.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            texts, row = batch.column("text"), 0
            for data, signs, runs in _suspects(texts):
                at = _PLACES[np.minimum(data, 127)]
                total[0] += np.bincount(at[:-1] * STATES + at[1:], minlength=STATES * STATES)
                for i in np.flatnonzero(signs | runs):
                    text = texts[row + int(i)].as_py() or ""
                    for value in {text[a:b].split("=")[-1].split(":")[-1] for a, _, b in patterns(text, signs[i], runs[i])}:
                        own = np.bincount(_pairs(value), minlength=STATES * STATES)
                        total[1] += own
                        total[0] -= np.minimum(own, total[0])
                row += len(signs)
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(total[label, pair])], ["label", "pair", "n"])

    counts = np.full((2, STATES, STATES), 0.5)
    for label, pair, n in docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n")).collect():
        counts[label].flat[pair] += n
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return MarkovRatio((chance[1] - chance[0]).ravel())


def patterns(text: str, signs: bool = True, runs: bool = True) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of what the fixed patterns find, in a text that has ':' or '=', or a long run."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if signs else []
    if runs:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return found


class SecretFinder:
    """Spans ``(start, kind, end)`` of secrets, in order of start and then of ``KINDS``."""

    def __init__(self, model: MarkovRatio, threshold: float = THRESHOLD):
        self.model, self.threshold = model, threshold

    def spans(self, text: str, signs: bool = True, runs: bool = True) -> list[tuple[int, str, int]]:
        found = patterns(text, signs, runs)
        if runs:
            end = 0
            for a, _, b in [*sorted(found), (len(text), "", len(text))]:
                for m in _RUN.finditer(text, end, max(a, end)):
                    found += [(m.start() + first, "random", m.start() + last) for first, last in self.model.random_strings(m[0], self.threshold)]
                end = max(end, b)
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))

    def of(self, column: pa.Array) -> Iterator[tuple[str | None, list[tuple[int, str, int]]]]:
        """Each text that may hold secrets with its spans; ``None`` and no spans for the others."""
        row = 0
        for _, signs, runs in _suspects(column):
            for i in range(len(signs)):
                text = (column[row + i].as_py() or "") if signs[i] or runs[i] else None
                yield text, self.spans(text, signs[i], runs[i]) if text else []
            row += len(signs)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        found = [[{"kind": kind, "start": a, "end": b} for a, kind, b in spans] for _, spans in self.of(column)]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]


def find_secrets(docs: DataFrame, model: MarkovRatio, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``) and ``spans`` (``kind, start, end`` in characters) of every row; null texts have none."""
    return per_text(docs, SecretFinder(model), "spans array<struct<kind: string, start: long, end: long>>", keep)


def mask_secrets(docs: DataFrame, model: MarkovRatio, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; rows, other columns and null texts stay as they are."""
    finder = SecretFinder(model)

    def masked(text: str, spans: list[tuple[int, str, int]]) -> str:
        out, end = [], 0
        for a, _, b in spans:
            if a >= end:
                out += [text[end:a], mark]
            end = max(end, b)
        return "".join([*out, text[end:]])

    kernel = lambda column: [pa.array([masked(text, spans) if spans else None for text, spans in finder.of(column)], pa.string())]
    done = per_text(docs, kernel, "masked string")
    return done.select(*[F.coalesce("masked", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
