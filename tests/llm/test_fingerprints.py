"""Fingerprints against whole sets of shingles. All texts are made up for the test."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from transloom.llm.fingerprints import LEAST, containment, fingerprint_texts, likeness, merge_fingerprints


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    """Texts of very unequal lengths that share a part of their words, and odd ones; columns are named like results."""
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    rows = []
    for n in (6, 12, 60, 400, 4000, 60000):
        for share in (0, 0.3, 0.7, 1):
            whole = draw(n)
            start = rng.randrange(1 + n // 2)
            part = whole[start:start + max(1, int(share * n / 2))] if share else []
            rows.append((" ".join(whole), " ".join(part + draw(int((1 - share) * n / 2)))))
    rows += [(None, None), ("", " \n"), ("One", "one"), ("a b c d e f", None)]
    docs = spark.createDataFrame([(i, a, b, "r") for i, (a, b) in enumerate(rows)], "doc_id long, text string, other string, row string").repartition(3)
    found = fingerprint_texts(docs, {"text": "a", "other": "b"}, ["doc_id", "row", "text"])
    return rows, found


def test_likeness_estimates_the_shared_part(pairs):
    rows, found = pairs
    got = {r.doc_id: r for r in found.select("row.doc_id", F.size("a").alias("n"), containment(F.col("b"), F.col("a")).alias("held"), likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    assert len(got) == len(rows)
    for i, (a, b) in enumerate(rows):
        a, b = _shingles(a), _shingles(b)
        smaller = min(len(a), len(b))
        want = len(a & b) / smaller if smaller else float(a == b)
        # Short texts are compared in full, long ones by an eighth of their shingles.
        assert got[i].like == pytest.approx(want, abs=1e-9 if max(len(a), len(b)) < LEAST else 0.25 if smaller < 1000 else 0.08), i
        assert got[i].n <= max(LEAST, len(a) // 6) and (got[i].n > 0) == bool(a)
        assert got[i].held is None or 0 <= got[i].held <= 1


def test_fingerprints_merge(pairs):
    """A text together with a part of it has the text's own fingerprint; nothing is held twice or out of order."""
    rows, found = pairs
    got = {r.doc_id: r for r in found.select("row.doc_id", "a", merge_fingerprints(F.col("a"), F.col("b")).alias("merged")).collect()}
    parts = [i for i, (a, b) in enumerate(rows) if _shingles(b) < _shingles(a)]
    assert len(parts) >= 5
    assert all(got[i].merged == got[i].a for i in parts)
    assert all(r.merged == sorted(set(r.merged)) for r in got.values())


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_texts(nothing, {"text": "f"}, ["doc_id"]).count() == 0


def test_fingerprints_of_very_long_texts_are_compared_quickly(spark):
    """The range that both fingerprints cover is found once, not for every hash of them."""
    n = 40_000
    pair = spark.range(1).select(F.sequence("id", F.col("id") + n - 1).alias("a"), F.sequence(F.col("id") + n // 2, F.col("id") + 2 * n).alias("b")).localCheckpoint()
    began = time.monotonic()
    assert pair.select(containment(F.col("a"), F.col("b"))).first()[0] == 0.5
    assert time.monotonic() - began < 10
