"""Graph jobs over a repository's Python code: class-hierarchy depth and import closure.

Both are iterative: each round is one join of a frontier with an edge table,
and the loop ends when a round adds nothing, however long the longest chain is. Every few rounds the working tables are
checkpointed to the shared checkpoint folder, which cuts the lineage so a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.session import checkpoint_root

KEY = ["repo", "path"]
# Rounds between lineage cuts.
CHECKPOINT_EVERY = 3


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Cut the lineage of a growing table every few rounds."""
    return _materialize(df) if round_no % CHECKPOINT_EVERY == 0 else df


def class_hierarchy_depth(classes: DataFrame) -> DataFrame:
    """Depth of every class in its repository's inheritance chain (null on or above a cycle).

    A base resolves by its simple name to every class of the repository with
    that name. Depth is computed per (repo, name) rather than per class pair:
    a name's depth is the largest depth of the classes holding it, and a class
    is settled once every base name it resolves to is settled. So the work per
    round is linear in classes and bases, and no class-to-class pairs are
    formed even when many classes share a name.
    """
    # The classes come from parsing source; write them once so rounds never parse again.
    cls = _materialize(classes.select(*KEY, "line", "name", "bases")
                       .withColumn("cid", F.sha2(F.concat_ws("\u0000", "repo", "path",
                                                             F.col("line").cast("string")), 256)))
    names = cls.select("repo", "name").distinct()
    edges = _materialize(cls.select("repo", "cid", F.explode(F.array_distinct(F.transform(
        "bases", lambda b: F.substring_index(b, ".", -1)))).alias("base"))
        .join(names.withColumnRenamed("name", "base"), ["repo", "base"], "left_semi"))
    n_bases = edges.groupBy("repo", "cid").agg(F.count(F.lit(1)).alias("n_bases"))
    state = (cls.select("repo", "cid", "name").join(n_bases, ["repo", "cid"], "left")
             .select("repo", "cid", "name", F.coalesce("n_bases", F.lit(0)).alias("n_bases"),
                     F.when(F.col("n_bases").isNull(), F.lit(0)).alias("depth")))
    state = _cut(state, 0)
    for round_no in count(1):
        settled = state.filter(F.col("depth").isNotNull())
        unsettled = state.filter(F.col("depth").isNull())
        # A name is settled when all classes holding it are settled.
        name_state = state.groupBy("repo", "name").agg(
            F.max("depth").alias("name_depth"),
            F.count_if(F.col("depth").isNull()).alias("open"))
        ready_names = name_state.filter(F.col("open") == 0).select(
            "repo", F.col("name").alias("base"), "name_depth")
        e = edges.join(unsettled.select("repo", "cid"), ["repo", "cid"], "left_semi")
        progress = (e.join(ready_names, ["repo", "base"], "left")
                    .groupBy("repo", "cid").agg(F.count("name_depth").alias("ready"),
                                                F.max("name_depth").alias("m")))
        newly = (unsettled.join(progress, ["repo", "cid"], "inner")
                 .filter(F.col("ready") == F.col("n_bases"))
                 .select("repo", "cid", "name", "n_bases", (F.col("m") + 1).alias("depth")))
        newly = _materialize(newly)
        if newly.isEmpty():
            break
        still = unsettled.join(newly.select("repo", "cid"), ["repo", "cid"], "left_anti")
        state = _cut(settled.unionByName(newly).unionByName(still), round_no)
    return cls.join(state.select("repo", "cid", "depth"), ["repo", "cid"], "left").select(
        *KEY, "line", "name", F.col("depth").cast("int").alias("depth"))


def file_stems(py_files: DataFrame) -> DataFrame:
    """Every name under which a Python file can be imported: ``repo, stem, path``.

    A file 'p/q/a/b.py' answers to 'b', 'a/b', 'q/a/b' and 'p/q/a/b'; a package
    file 'p/a/b/__init__.py' also answers to 'b', 'a/b' and 'p/a/b'. The keys
    are path suffixes at '/' boundaries, so resolving a module is an equi-join
    on ``(repo, stem)`` rather than a suffix comparison of every pair.
    """
    no_ext = F.regexp_replace(F.col("path"), r"\.py$", "")
    parts = F.split(no_ext, "/")
    n = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, -i, i), "/"))
    pkg = F.regexp_extract(F.col("path"), r"^(.*)/__init__\.py$", 1)
    pkg_parts = F.split(pkg, "/")
    pkg_suffixes = F.when(pkg != "", F.transform(F.sequence(F.lit(1), F.size(pkg_parts)),
                                                 lambda i: F.array_join(F.slice(pkg_parts, -i, i), "/"))) \
        .otherwise(F.array().cast("array<string>"))
    return py_files.select("repo", "path", F.explode(F.array_distinct(F.concat(suffixes, pkg_suffixes))).alias("stem"))


def import_edges(modules: DataFrame, py_files: DataFrame) -> DataFrame:
    """Edges ``repo, src, dst`` from importing files to the files their modules resolve to."""
    m = modules.select("repo", F.col("path").alias("src"), F.regexp_replace("module", r"\.", "/").alias("stem")).distinct()
    stems = file_stems(py_files).select("repo", "stem", F.col("path").alias("dst"))
    return m.join(stems, ["repo", "stem"]).select("repo", "src", "dst").filter(F.col("src") != F.col("dst")).distinct()


def import_closure(modules: DataFrame, py_files: DataFrame, ok_files: DataFrame) -> DataFrame:
    """Direct and transitive in-repository dependencies of every parsed Python file.

    Reachability grows by semi-naive rounds: only pairs found in the last round
    are extended by one edge, and pairs already known are removed with an
    anti-join. The pair table is partitioned by ``(repo, src)``; its size is the
    answer itself (the reachable sets), which the counts need exactly.
    """
    edges = _materialize(import_edges(modules, py_files))
    hop = edges.select("repo", F.col("src").alias("mid"), F.col("dst").alias("next"))
    reach = edges
    frontier = edges
    for round_no in count(1):
        step = (frontier.withColumnRenamed("dst", "mid").join(hop, ["repo", "mid"])
                .select("repo", "src", F.col("next").alias("dst"))
                .filter(F.col("src") != F.col("dst")).distinct())
        new = step.join(reach, ["repo", "src", "dst"], "left_anti")
        new = _materialize(new)
        if new.isEmpty():
            break
        reach = _cut(reach.unionByName(new), round_no)
        frontier = new
    direct = edges.groupBy("repo", "src").agg(F.count(F.lit(1)).alias("direct"))
    reachable = reach.groupBy("repo", "src").agg(F.count(F.lit(1)).alias("reachable"))
    out = (ok_files.select("repo", "path").join(direct.withColumnRenamed("src", "path"), KEY, "left")
           .join(reachable.withColumnRenamed("src", "path"), KEY, "left"))
    zero = F.lit(0).cast("long")
    return out.select(*KEY, F.coalesce("direct", zero).alias("direct"), F.coalesce("reachable", zero).alias("reachable"))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose links are the two columns of ``links``.

    Returns ``node, component`` for every node that has a link to another one;
    ``component`` is the smallest node reachable. Each round replaces links by
    links to smaller nodes: first every larger neighbour of a node is tied to the
    smallest one, then every smaller one is. The number of links never grows, and
    the rounds follow the logarithm of the longest path, not its length. Every
    round is written to the shared checkpoint folder. Links that point at null or
    at the node itself count for nothing.
    """
    a, b = links.columns
    pairs = _materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    seen = None
    while True:
        mark = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(mark) == seen:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        seen = tuple(mark)
        both = pairs.union(pairs.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        tied = larger.join(least, "u")
        smaller = tied.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = _materialize(smaller.union(least.select("u", "m")).distinct())


def import_components(modules: DataFrame, py_files: DataFrame) -> DataFrame:
    """Groups of a repository's Python files connected through imports (either direction).

    Output: one row per file with ``component`` (the smallest path in its group,
    byte order) and ``size`` (files in the group).
    """
    node = lambda path: F.concat_ws("\u0000", "repo", path)
    edges = import_edges(modules, py_files)
    found = connected_components(edges.select(node("src").alias("a"), node("dst").alias("b")))
    files = py_files.select("repo", "path").distinct().withColumn("node", node("path"))
    labels = files.join(found, "node", "left").select(
        "repo", "path", F.coalesce(F.element_at(F.split("component", "\u0000"), 2), "path").alias("component"))
    sizes = labels.groupBy("repo", "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["repo", "component"]).select("repo", "path", "component", "size")
