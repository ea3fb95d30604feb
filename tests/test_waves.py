"""Migration waves against reachability, for repositories ordered in one task and by rounds."""

from __future__ import annotations

import os
import random

import pytest

from compare import data_dir
from transloom.operators.waves import group_waves, migration_waves
from transloom.plans import migration


def _expected(files: list[str], edges: set[tuple[str, str]]) -> dict[str, tuple[int, int]]:
    reach = {f: {b for a, b in edges if a == f} for f in files}
    for middle in files:
        for f in files:
            if middle in reach[f]:
                reach[f] |= reach[middle]
    group = {f: frozenset({f} | {g for g in reach[f] if f in reach[g]}) for f in files}
    waves: dict[frozenset, int] = {}

    def wave(g: frozenset) -> int:
        if g not in waves:
            waves[g] = max((1 + wave(group[b]) for a, b in edges if a in g and b not in g), default=0)
        return waves[g]

    return {f: (wave(group[f]), len(group[f])) for f in files}


def _check(spark, shapes: dict[str, tuple[int, int]], task_edges: int) -> None:
    rng = random.Random(11)
    files, edges, want = [], [], {}
    for repo, (n, m) in shapes.items():
        own = [f"{i}.py" for i in range(n)]
        links = {tuple(rng.sample(own, 2)) for _ in range(m)}
        files += [(repo, f) for f in own]
        edges += [(repo, a, b) for a, b in links]
        want |= {(repo, f): v for f, v in _expected(own, links).items()}
    got = migration_waves(spark.createDataFrame(files, "repo string, path string"),
                          spark.createDataFrame(edges, "repo string, src string, dst string"), task_edges)
    assert {(r.repo, r.path): (r.wave, r.group_size) for r in got.collect()} == want


def test_waves_of_random_repositories(spark):
    _check(spark, {f"a/{n}-{m}": (n, m) for n in (3, 10, 40) for m in (0, 8, 12, 45)}, 1000)


def test_large_repositories_are_ordered_by_rounds(spark):
    _check(spark, {"a/small": (4, 3), "b/large": (7, 9)}, 4)


def test_long_chains_and_cycles():
    n = 200_000
    chain = group_waves([*range(n), n - 1], [*range(1, n)])
    assert chain == ([*range(n - 1, -1, -1)], [1] * n)
    assert group_waves([*range(n + 1)], [*range(1, n), 0]) == ([0] * n, [n] * n)


def test_imports_lead_to_lower_waves(spark):
    files, edges = migration.file_imports(spark, os.path.join(data_dir(), "sf0.001"))
    got = {(r.repo, r.path): r.wave for r in migration_waves(files, edges).collect()}
    links = [(got[r.repo, r.src], got[r.repo, r.dst]) for r in edges.collect()]
    assert len(got) == files.count() and links and all(a >= b for a, b in links) and any(a > b for a, b in links)
