"""Near-duplicate embeddings: flat neighbour graphs over overlapping clusters, searched from their medoids.

Equal vectors are reduced to one first. Every vector joins all clusters whose
centre is nearly as close as its nearest one, and asks for its links in the nearest
one only, so a link is found where either end is a member of the other's nearest
cluster. A cluster's members come in blocks of bounded size, most of them in one. In
each block, vectors are dealt to overlapping shards; each shard's neighbours are
pruned robustly (a neighbour is dropped if one already kept is much closer to it),
and the shards' lists are united into one flat graph, with links back. A greedy
search from the shards' medoids leads to each asking vector's surroundings, and then
spreads over everything within range. Cosines are in double precision. A sample of
vectors is compared with all others, which shows how many links were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.operators.graphs import connected_components
from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

#: Vectors for each cluster, and at most so many clusters and so many vectors to find their centres from.
CLUSTER_ROWS, MAX_CLUSTERS, FIT_ROWS = 1000, 4096, 32768
#: How much less than with its nearest centre a vector's cosine with the centre of another of its clusters may be.
MARGIN = 0.08
BLOCK_ROWS, SHARDS, DEGREE, POOL, STEPS = 8192, 8, 16, 32, 24
#: Vectors, about, whose links are also counted exactly.
AUDITED = 512
_SLACK = 1.2  # a neighbour is dropped if a kept one is so many times closer to it than the vector is


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``k`` clusters of the unit vectors ``x``."""
    centres = x[np.random.default_rng(7).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 0, total / np.where(size > 0, size, 1), centres)
    return centres


def _pruned(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` robustly pruned neighbours among ``rows`` for each of them; -1 where there are fewer."""
    own = x[rows]
    out = np.full((len(rows), DEGREE), -1, np.int64)
    pool = min(POOL, len(rows) - 1)
    if pool < 1:
        return out
    for low in range(0, len(rows), 512):
        near = own[low:low + 512] @ own.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -2
        at = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        at = np.take_along_axis(at, np.argsort(-np.take_along_axis(near, at, 1), axis=1, kind="stable"), 1)
        away = 2 - 2 * np.take_along_axis(near, at, 1)  # squared distances
        between = 2 - 2 * own[at] @ own[at].transpose(0, 2, 1)
        open_ = np.ones(at.shape, bool)
        for k in range(DEGREE):
            best = np.argmax(open_, axis=1)
            some = open_[np.arange(len(at)), best]
            out[low:low + len(at), k] = np.where(some, rows[at[np.arange(len(at)), best]], -1)
            open_ &= between[np.arange(len(at)), best] * _SLACK ** 2 > away
            open_[np.arange(len(at)), best] = False
    return out


def _graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists of a block, united from its overlapping shards, and the shards' medoids."""
    x = x.astype(np.float32)  # enough to choose neighbours
    centres = _centres(x, min(SHARDS, max(1, len(x) // 64)))
    near = x @ centres.T
    nearest = np.argsort(-near, axis=1)[:, :2]
    lists, medoids = [], []
    for shard in range(len(centres)):
        rows = np.flatnonzero((nearest == shard).any(axis=1))
        if len(rows):
            united = np.full((len(x), DEGREE), -1, np.int64)
            united[rows] = _pruned(x, rows)
            lists.append(united)
            medoids.append(rows[np.argmax(near[rows, shard])])
    graph = np.sort(np.concatenate(lists, axis=1), axis=1)[:, ::-1][:, :2 * DEGREE]
    # Links back, first to the vectors that fewest others lead to, so that none is cut off.
    source, _ = np.nonzero(graph >= 0)
    target = graph[graph >= 0]
    order = np.lexsort((np.bincount(target, minlength=len(x))[source], target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full(graph.shape, -1, np.int64)
    few = rank < back.shape[1]
    back[target[few], rank[few]] = source[few]
    return np.concatenate([graph, back], axis=1), np.array(medoids)


def _links(x: np.ndarray, asking: np.ndarray, own: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``asking``, row of ``x``) with a cosine of ``least`` or more; ``own`` has the rows of ``asking`` in ``x``, if they are there."""
    graph, medoids = _graph(x)
    found = []
    for low in range(0, len(asking), 512):
        q = asking[low:low + 512]
        everyone = np.arange(len(q))
        seen = np.full((len(q), len(x)), -2.0)

        def visit(who: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            fresh = (rows >= 0) & (seen[who, rows] == -2)
            pairs = np.unique(who[fresh] * len(x) + rows[fresh])
            who, rows = pairs // len(x), pairs % len(x)
            for part in range(0, len(who), 65536):
                a, b = who[part:part + 65536], rows[part:part + 65536]
                seen[a, b] = np.einsum("ij,ij->i", q[a], x[b])
            return who, rows

        visit(np.repeat(everyone, len(medoids)), np.tile(medoids, len(q)))
        if own is None:  # only the search leads to what is in range, so it goes on from the best places, however good they are
            spent = np.zeros(seen.shape, bool)
            for _ in range(STEPS):
                best = np.argmax(np.where(spent, -3.0, seen), axis=1)
                spent[everyone, best] = True
                visit(np.repeat(everyone, graph.shape[1]), graph[best].ravel())
        else:  # vectors of the block also start from themselves, so the search ends where no neighbour is nearer
            best = medoids[np.argmax(seen[:, medoids], axis=1)]
            who = everyone
            while len(who):
                near = graph[best[who]]
                visit(np.repeat(who, near.shape[1]), near.ravel())
                cosines = np.where(near >= 0, seen[who[:, None], near], -3.0)
                at = np.argmax(cosines, axis=1)
                nearer = cosines[np.arange(len(who)), at] > seen[who, best[who]]
                best[who[nearer]] = near[nearer, at[nearer]]
                who = who[nearer]
            visit(everyone, own[low:low + 512])
        who, rows = np.nonzero(seen >= least)
        if own is not None:
            who, rows = np.append(who, everyone), np.append(rows, own[low:low + 512])
        while len(who):  # spread over all that is in range
            who, rows = visit(np.repeat(who, graph.shape[1]), graph[rows].ravel())
            close = seen[who, rows] >= least
            who, rows = who[close], rows[close]
        who, rows = np.nonzero(seen >= least)
        found.append((who + low, rows))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept, exact_links`` for every row.

    A vector that is null, empty or zero, or holds a null or a number that isn't finite, links with nothing; so do vectors
    of different lengths. Repeated rows link with each other. A row without ``vec_id`` is counted as a link but names no
    component. An empty table gives no rows. Links are never false. Nearly all are found: ``exact_links`` has the number of
    links by comparison with all vectors for about ``AUDITED`` vectors, chosen by a hash of their ids, and null for the others.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.coalesce(finite, F.lit(False)))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).where("node is not null")
    distinct = write_table(distinct.withColumn("size", F.size("embedding")), new_run_dir(spark, "vectors") + "/t")

    def some(size: int, count: int, most: int) -> pa.Table:
        """About ``most`` vectors of one length, or all if there are fewer."""
        own = distinct.where((F.col("size") == size) & (F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, most / count))))
        return own.select("node", "embedding").toArrow()

    centres, audited = {}, {}
    for row in distinct.groupBy("size").count().collect():
        fit = _matrix(some(row["size"], row["count"], FIT_ROWS).column("embedding"))
        centres[row["size"]] = _centres(fit, max(1, min(MAX_CLUSTERS, row["count"] // CLUSTER_ROWS)))
        audited[row["size"]] = some(row["size"], row["count"], AUDITED)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                near = _matrix(part.column("embedding")) @ centres[int(size)].T
                joined = near >= near.max(axis=1, keepdims=True) - MARGIN
                row, cluster = np.nonzero(joined)
                ends = np.append(0, np.cumsum(joined.sum(axis=1)))
                clusters = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cluster))
                yield pa.RecordBatch.from_arrays([
                    *(part.column(name).take(pa.array(row)) for name in ("node", "copies", "embedding", "size")),
                    pa.array(cluster), pa.array(near.argmax(axis=1)[row]), clusters.take(pa.array(row))],
                    ["node", "copies", "embedding", "size", "cluster", "home", "clusters"])

    dealt = write_table(distinct.mapInArrow(members, "node long, copies long, embedding array<double>, size int, cluster long, home long, clusters array<long>"),
                        new_run_dir(spark, "members") + "/t")
    cluster = ["size", "cluster"]
    blocks = dealt.groupBy(*cluster).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = dealt.join(F.broadcast(blocks), cluster).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each block of members meets each block of asking vectors of its cluster, one task for every two blocks.
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    own = placed.withColumn("member", F.lit(True)).withColumn("other", every)
    asks = (placed.where("home = cluster and blocks > 1").withColumn("member", F.lit(False)).withColumnRenamed("block", "other")
            .withColumn("block", every).where("block <> other"))

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, cluster, block, other = (k.as_py() for k in key)
        member = table.column("member").to_numpy()
        inside, at = table.filter(pa.array(member)), None
        if block == other:
            at = np.flatnonzero(inside.column("home").to_numpy() == cluster)
            asking = inside.take(pa.array(at))
        else:
            asking = table.filter(pa.array(~member))
        nodes, askers = inside.column("node").to_numpy(), asking.column("node").to_numpy()
        if not len(nodes) or not len(askers):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        who, rows = _links(_matrix(inside.column("embedding")), _matrix(asking.column("embedding")), at, least)
        different = nodes[rows] != askers[who]
        who, rows = who[different], rows[different]
        # A link counts for the vector that asks, and here also for the other end if that can't find it in its own nearest cluster.
        home, clusters = inside.column("home").to_numpy()[rows], asking.column("clusters").combine_chunks()
        span = len(centres[key[0].as_py()])
        joined = np.repeat(np.arange(len(askers)), clusters.value_lengths().to_numpy()) * span + clusters.flatten().to_numpy()
        unseen = ~np.isin(who * span + home, joined)
        links = np.bincount(who, weights=inside.column("copies").to_numpy()[rows], minlength=len(askers)).astype(np.int64)
        back = np.bincount(rows[unseen], weights=asking.column("copies").to_numpy()[who[unseen]], minlength=len(nodes)).astype(np.int64)
        # The smallest node that each one reaches within the task: no pair leaves it.
        names, at = np.unique(np.concatenate([askers[who], nodes[rows]]), return_inverse=True)
        a, b, root = at[:len(who)], at[len(who):], np.arange(len(names))
        while True:
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        return pa.table({"node": np.concatenate([askers, nodes[back > 0], names]), "links": np.concatenate([links, back[back > 0], np.zeros(len(names), np.int64)]),
                         "root": np.concatenate([askers, nodes[back > 0], names[root]])})

    found = own.unionByName(asks).groupBy(*cluster, "block", "other").applyInArrow(search, "node long, links long, root long")
    found = write_table(found, new_run_dir(spark, "vector-links") + "/t")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {size: np.zeros(sample.num_rows, np.int64) for size, sample in audited.items()}
        chosen = {size: _matrix(sample.column("embedding")) for size, sample in audited.items() if sample.num_rows}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.intersect1d(sizes, list(chosen)):
                part = batch.filter(pa.array(sizes == size))
                total[size] += (chosen[size] @ _matrix(part.column("embedding")).T >= least) @ part.column("copies").to_numpy()
        for size in chosen:
            yield pa.RecordBatch.from_arrays([audited[size].column("node").combine_chunks(), pa.array(total[size])], ["node", "near"])

    exact = distinct.mapInArrow(compare, "node long, near long").groupBy("node").agg((F.sum("near") - 1).alias("exact_links"))
    named = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(connected_components(found.where("node <> root").select("node", "root")), "node", "left")
             .join(F.broadcast(exact), "node", "left")
             .select("embedding", "copies", "links", "exact_links", F.coalesce("component", "node").alias("component")))
    good = usable.join(named, "embedding", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"), "exact_links")
    rest = rows.where(~F.coalesce(finite, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                                                     F.lit(None).cast("long").alias("exact_links"))
    return good.union(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
