"""Node search, status and documents on sources and documents made up for the test, some of them broken."""

from __future__ import annotations

import json

import pytest

from transloom.operators import nodes

SOURCES = [("a.py", "python", "class A:\n    def f(self):\n        def g(): pass\n    def h(self): pass\ndef top(): pass\n"), ("b.py", "python", "def (:"), ("c.go", "go", "func main() {\n}\ntype T struct {\n}\n"),
           ("d.js", "javascript", "let x"), ("e.py", "python", None)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([("r", *s) for s in SOURCES], "repo string, path string, language string, text string")


def test_status_of_every_file_in_one_pass(texts):
    found = nodes.parse_status(texts)
    got = {r.path: (r.status, r.error and r.error.split(":")[0]) for r in found.collect()}
    assert got == {"a.py": ("ok", None), "b.py": ("parse_error", "SyntaxError"), "c.go": ("ok", None), "e.py": ("ok", None),
                   "d.js": ("unsupported", "no syntax extractor for language javascript")}
    assert got == {r.path: (r.status, r.error and r.error.split(":")[0]) for r in nodes.file_status(nodes.corpus_nodes(texts)).collect()}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_nodes_within_others(texts):
    corpus = nodes.corpus_nodes(texts)
    named = lambda found: sorted((r.path, r.name) for r in found.collect())
    assert named(nodes.find_nodes(corpus, "function")) == [("a.py", "f"), ("a.py", "g"), ("a.py", "h"), ("a.py", "top"), ("c.go", "main")]
    classes = corpus.where("kind = 'class'").select("repo", "path", "node_id")
    assert named(nodes.find_nodes(corpus, "function", classes)) == [("a.py", "f"), ("a.py", "g"), ("a.py", "h")]
    assert named(nodes.find_nodes(corpus, "class", classes)) == [("a.py", "A"), ("c.go", "T")]


def test_a_broken_document_is_one_row(spark):
    docs = {"ok": {"kind": "module", "children": [{"kind": "function", "name": "f", "line": 3}, {"kind": "odd"}]}, "number": {"name": 7},
            "child": {"children": ["text"]}, "surrogate": {"name": "\ud800"}, "list": [1]}
    rows = [("r", name, json.dumps(doc)) for name, doc in docs.items()] + [("r", "text", "{"), ("r", "none", None)]
    got = {}
    for r in nodes.nodes_from_json(spark.createDataFrame(rows, "repo string, path string, document string")).collect():
        got.setdefault(r.path, []).append((r.node_id, r.parent_id, r.kind, r.name, r.error is None))
    assert got["ok"] == [(0, None, "module", None, True), (1, 0, "function", "f", True), (2, 0, "unknown", None, True)]
    assert got["surrogate"] == [(0, None, "module", "?", True)]
    assert all(got[name] == [(0, None, "module", None, False)] for name in ("number", "child", "list", "text", "none"))
