"""Text, syntax and mapping jobs against plain-Python statements of their rules."""

from __future__ import annotations

import ast
import json
import os
import re

import pytest

from pyspark.sql import functions as F
from compare import duck
from transloom.functions.text import camel_case, pascal_case, snake_case
from transloom.plans import code, migration, mappings_sql

FOLDERS = ["sf0.001", "odd"]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rename_examples(spark):
    df = spark.createDataFrame([(s,) for s in ["getHistory", "HTTPServer", "Foo_Bar", "_", "ünïCode", ""]], "s string")
    got = {r.s: (r.a, r.b, r.c) for r in df.select("s", snake_case(F.col("s")).alias("a"),
                                                    pascal_case(F.col("s")).alias("b"),
                                                    camel_case(F.col("s")).alias("c")).collect()}
    assert got["getHistory"] == ("get_history", "Gethistory", "gethistory")
    assert got["HTTPServer"][0] == "http_server"
    assert got["Foo_Bar"] == ("foo__bar", "FooBar", "fooBar")
    assert got["_"] == ("_", "", "_")
    assert got[""] == ("unknown", "Unknown", "unknown")


def _effective(base, kind, pair):
    df = duck(base, f"WITH {mappings_sql.EFFECTIVE_CTE} SELECT * FROM eff WHERE kind = '{kind}'")
    return {(r.source_lang, r.target_lang, r.source_name): r.target_name for r in df.itertuples()
            if (r.source_lang, r.target_lang) in pair}


def _components_check(spark, base, by_repo, edges):
    """Union-find over the same import edges gives the same groups as the Spark job."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for repo, paths in by_repo.items():
        for p in paths:
            find((repo, p))
    for (repo, src), dsts in edges.items():
        for d in dsts:
            a, b = find((repo, src)), find((repo, d))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = []
    for members in groups.values():
        label = min(members, key=lambda n: n[1].encode())[1]
        want += [(repo, path, label, len(members)) for repo, path in members]
    got = _rows(migration.dependency_graph_components(spark, base), ["repo", "path", "component", "size"])
    assert got == sorted(want)
