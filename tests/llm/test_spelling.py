"""Spelling variants against a comparison of every two words. All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from transloom.llm.spelling import near_words, spelling_variants, words_in


def _edits(word: str, letters: str) -> set[str]:
    """Everything one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def _expected(counts: dict[str, int]) -> set[tuple]:
    letters = "".join(sorted({c for w in counts for c in w}))
    near = {w: [v for v in _edits(w, letters) if v in counts] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return rows


@pytest.mark.parametrize("letters", ["abé", "aaaab", "abcdefghijklmnopqrstuvwxyzàÿ×"])
def test_variants_equal_those_of_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(150)}
    words |= {rng.choice(sorted(_edits(w, letters))) for w in sorted(words) for _ in range(2)}
    # A chain of forms that takes several rounds to follow.
    counts = {w: rng.randrange(1, 40) for w in words} | {"z" * 6 + "y" * i: 3 * 2 ** i for i in range(8)}
    rows = [(w, "s") for w, n in counts.items() for _ in range(n)] + [(None, None), ("", "s"), ("abcd", None)] * 5
    table = spark.createDataFrame(rows, "word string, form string").repartition(3)
    got = spelling_variants(table).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == _expected({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 _ 34", "ÉTÉ Été x÷y Straße-Haus it's Ābc", "long" * 30000 + " tail tail"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = Counter((r.doc_id, r.word) for r in words_in(docs).collect())
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    assert got == Counter((i, lower(run)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_no_words(spark):
    nothing = spark.createDataFrame([], "word string, n int")
    assert spelling_variants(nothing).count() == 0 and near_words(nothing).count() == 0
