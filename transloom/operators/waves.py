"""Migration waves: an order of files in which everything that a file imports goes before it.

Files that import one another in a cycle form a group and move together. Within a
group's wave nothing depends on anything else of that wave, so its files can be
migrated at the same time.

The imports of a repository are small next to its files, and one task orders those of
a repository in a single pass, however long its chains are. A repository with more imports than
a task should hold is ordered by rounds of joins instead, which give the same waves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

#: Imports of one repository that a single task orders.
TASK_EDGES = 5_000_000


def group_waves(starts: list[int], targets: list[int]) -> tuple[list[int], list[int]]:
    """Wave and group size of every node of a graph; node ``i`` imports ``targets[starts[i]:starts[i + 1]]``.

    One depth-first pass finds the cycles. A group is complete only after all that it
    imports, so its wave is known as soon as the group is.
    """
    n = len(starts) - 1
    seen, low, wave, size = [-1] * n, [0] * n, [-1] * n, [0] * n
    open_nodes, clock = [], 0
    for first in range(n):
        if seen[first] >= 0:
            continue
        path = [(first, starts[first])]
        seen[first] = low[first] = clock
        clock += 1
        open_nodes.append(first)
        while path:
            node, at = path.pop()
            if at < starts[node + 1]:
                path.append((node, at + 1))
                other = targets[at]
                if seen[other] < 0:
                    seen[other] = low[other] = clock
                    clock += 1
                    open_nodes.append(other)
                    path.append((other, starts[other]))
                elif wave[other] < 0:
                    low[node] = min(low[node], seen[other])
                continue
            if path:
                low[path[-1][0]] = min(low[path[-1][0]], low[node])
            if low[node] == seen[node]:
                cut = len(open_nodes) - 1
                while open_nodes[cut] != node:
                    cut -= 1
                group = open_nodes[cut:]
                del open_nodes[cut:]
                below = [wave[t] for member in group for t in targets[starts[member]:starts[member + 1]]]
                own = 1 + max(below, default=-1)
                for member in group:
                    wave[member], size[member] = own, len(group)
    return wave, size


def _waves_of_repo(edges: pa.Table) -> pa.Table:
    files = pa.chunked_array([*edges["src"].chunks, *edges["dst"].chunks]).combine_chunks().dictionary_encode()
    src, dst = np.split(files.indices.to_numpy(), 2)
    order = np.argsort(src, kind="stable")
    starts = np.searchsorted(src[order], np.arange(len(files.dictionary) + 1))
    wave, size = group_waves(starts.tolist(), dst[order].tolist())
    repo = pa.array([edges["repo"][0].as_py()] * len(wave), pa.string())
    return pa.table({"repo": repo, "path": files.dictionary, "wave": pa.array(wave, pa.int32()), "group_size": pa.array(size, pa.int64())})


def _kept(table: DataFrame) -> DataFrame:
    """``table`` written to shared storage, so that a lost executor costs one round."""
    return write_table(table, new_run_dir(table.sparkSession, "waves") + "/t")


def _spread(values: DataFrame, edges: DataFrame, step: int = 0) -> DataFrame:
    """The greatest ``value`` that leads to each ``node`` over ``edges`` (``src, dst``), with ``step`` added per edge.

    Each round only passes on what changed in the last one.
    """
    values = values.select("node", "value", F.lit(True).alias("changed"))
    while not values.where("changed").isEmpty():
        value = F.col("value") + step if step else F.col("value")
        offers = values.where("changed").join(edges, F.col("node") == F.col("src")).groupBy("dst").agg(F.max(value).alias("offer"))
        raised = F.coalesce(F.col("offer") > F.col("value"), F.lit(False))
        values = _kept(values.join(offers, F.col("node") == F.col("dst"), "left")
                       .select("node", F.when(raised, F.col("offer")).otherwise(F.col("value")).alias("value"), raised.alias("changed")))
    return values.drop("changed")


def _waves_by_rounds(edges: DataFrame) -> DataFrame:
    """Waves of large repositories, by joins.

    Nodes carry random names. Two nodes of one cycle are reached by the same greatest name, and reach the same one, so
    edges between nodes that differ in either lie on no cycle and are cut. When every node's two names are equal, the
    name stands for its group. Names are random, so few cuts are needed.
    """
    node = lambda path: F.struct(F.xxhash64("repo", path).alias("name"), F.col("repo").alias("repo"), F.col(path).alias("path"))
    links = _kept(edges.select(node("src").alias("src"), node("dst").alias("dst")))
    nodes = _kept(links.select(F.col("src").alias("node")).union(links.select("dst")).distinct())
    inner = links
    while True:
        own = nodes.withColumn("value", F.col("node"))
        above = _spread(own, inner).withColumnRenamed("value", "above")
        below = _spread(own, inner.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumnRenamed("value", "below")
        named = _kept(above.join(below, "node"))
        if named.where("above != below").isEmpty():
            break
        ends = [named.select(F.col("node").alias(end), F.struct("above", "below").alias(f"{end}_names")) for end in ("src", "dst")]
        inner = _kept(inner.join(ends[0], "src").join(ends[1], "dst").where("src_names = dst_names").select("src", "dst"))
    groups = named.select("node", F.col("above").alias("group"))
    of = [groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group")) for end in ("src", "dst")]
    between = _kept(links.join(of[0], "src").join(of[1], "dst").where("src_group != dst_group")
                    .select(F.col("dst_group").alias("src"), F.col("src_group").alias("dst")).distinct())
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    waves = _spread(sizes.select(F.col("group").alias("node"), F.lit(0).alias("value")), between, 1)
    placed = groups.join(sizes, "group").join(waves.withColumnRenamed("node", "group"), "group")
    return placed.select("node.repo", "node.path", F.col("value").alias("wave"), "group_size")


def migration_waves(files: DataFrame, edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """One row per file: ``repo, path, wave, group_size``.

    ``edges`` has distinct ``repo, src, dst``: file ``src`` imports file ``dst``. A group is a set of files that all
    reach one another, or a single file; its wave is 0 if it imports nothing outside itself, else one more than the
    greatest wave that it imports. Files without imports in either direction are in wave 0. No files give no rows.
    """
    counts = edges.groupBy("repo").agg(F.count(F.lit(1)).alias("n"))
    large = counts.where(F.col("n") > task_edges).select("repo")
    found = (edges.join(large, "repo", "left_anti").groupBy("repo")
             .applyInArrow(_waves_of_repo, "repo string, path string, wave int, group_size long"))
    if not large.isEmpty():
        found = found.union(_waves_by_rounds(edges.join(large, "repo", "left_semi")))
    return files.join(found, ["repo", "path"], "left").select(
        "repo", "path", F.coalesce("wave", F.lit(0)).alias("wave"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
