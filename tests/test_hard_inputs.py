"""Inputs that are valid but rare. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from transloom.operators import extract, pyparse, whatif
from transloom.operators.graphs import connected_components
from transloom.plans import corpus, streams
from transloom.sources.tables import SCHEMAS


def _nodes(spark, text):
    df = spark.createDataFrame([("r", "a.py", text), ("r", "b.py", "x = 1\n")], "repo string, path string, text string")
    return df.mapInArrow(pyparse.nodes_of_batches, pyparse.NODE_DDL).collect()


def test_docstring_with_lone_surrogate_keeps_its_nodes(spark):
    rows = _nodes(spark, 'def f():\n    "\\ud800"\n')
    assert {r.path for r in rows} == {"a.py", "b.py"}
    assert [r.name for r in rows if r.kind == "function"] == ["f"]
    assert all(r.error is None for r in rows)


def test_deep_nesting_is_an_error_row_of_its_file(spark):
    rows = _nodes(spark, "x = " + "(" * 5000 + ")" * 5000)
    assert [r.error is None for r in rows if r.path == "a.py"] == [False]
    assert [r.error for r in rows if r.path == "b.py"] == [None, None]


def test_exception_groups_are_try_statements(spark):
    rows = _nodes(spark, "try:\n    pass\nexcept* ValueError:\n    pass\n")
    assert "try_catch" in {r.kind for r in rows}


def test_every_node_kind_reads_back():
    kinds = ["variable", "call", "binary_op", "unary_op", "literal", "identifier", "block", "lambda"]
    assert [pyparse.flatten_document(f'{{"kind": "{k}"}}')[0]["kind"] for k in kinds] == kinds


def test_packages_of_every_manifest_format(spark):
    rows = [
        ("requirements.txt", "Flask==1.0  # web\n\n# none\nnumpy>=1\n"),
        ("go.mod", "module m\nrequire (\n\ta.b/c v1 // was (old)\n\td.e/f v2\n)\nrequire g.h/i v3\n"),
        ("Cargo.toml", "[package]\nname = 'x'\n[dependencies]\nserde = \"1\"\n\"quoted-key\" = \"2\"\n[dev-dependencies]\nno = \"1\"\n"),
        ("package.json", '{"dependencies": {"react": "1", "vue": "2"}, "devDependencies": {"no": "1"}}'),
        ("pom.xml", "<dependency><artifactId>a</artifactId><exclusions><exclusion><artifactId>b</artifactId></exclusion></exclusions></dependency>"),
        ("build.gradle", "implementation 'g:n:1'\ncompile \"h:m:2\""),
    ]
    df = spark.createDataFrame([("r", f"{i}/{m}", m, t) for i, (m, t) in enumerate(rows)], "repo string, path string, manifest string, text string")
    got = {}
    for r in extract.manifest_packages(df).collect():
        got.setdefault(r.path.split("/")[1], set()).add(r.package)
    assert got == {"requirements.txt": {"flask", "numpy"}, "go.mod": {"a.b/c", "d.e/f", "g.h/i"}, "Cargo.toml": {"serde", "quoted-key"},
                   "package.json": {"react", "vue"}, "pom.xml": {"a", "b"}, "build.gradle": {"n", "m"}}


def test_package_json_that_is_not_json_has_no_packages(spark):
    texts = ["{'dependencies': {'a': '1'}}", '{"dependencies": {"a": "1"}} tail', "", "[1]"]
    df = spark.createDataFrame([("r", str(i), "package.json", t) for i, t in enumerate(texts)], "repo string, path string, manifest string, text string")
    assert extract.manifest_packages(df).count() == 0


def test_products_keep_all_digits(spark):
    df = spark.createDataFrame([(1 / 3, 3.0), (0.37, 3.0), (2.0, 1e13), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(whatif.product("a", "b")).collect()] == [1.0, 1.11, 2e13, None]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select((F.col("id") * 11 % 301).alias("a"), ((F.col("id") + 1) * 11 % 301).alias("b"))
    links = links.union(spark.createDataFrame([(1000, 1001), (5000, 5000), (None, 3)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    at = dt.datetime(2026, 1, 2)
    rows = [("o/n", f"src/{i}.py", "upsert", b"x = 1\n", "c" * 40, at, at) for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMAS["source_files"])
    table.repartition(3).write.parquet(f"{scratch_dir}/many/source_files.parquet")
    want = sorted(map(tuple, corpus.current_files(spark, f"{scratch_dir}/many").select("repo", "path").collect()))
    got = sorted(map(tuple, streams.current_files_stream(spark, f"{scratch_dir}/many").select("repo", "path").collect()))
    assert len(want) == 20 and got == want
