"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard checks.

Every document becomes its set of distinct word shingles. Two fixed permutations
of the 32-bit universe give all signature coordinates: the first one scatters the
shingles, then the second is applied after a circular shift that differs by
coordinate, and the smallest value is kept. Coordinates are cut into bands;
documents that agree on a band are candidates, and only an exact comparison of
full shingle sets makes a link.

Copies are reduced first: documents with equal sets form a class, and all later
work is on classes. Candidate pairs are formed in two rounds. The first compares
each class with the smallest class of each of its buckets, which joins large
groups at a cost linear in their size. The second looks at buckets whose classes
are still in different components: it compares their texts in blocks within a
task, which finds every remaining link, and no pairs leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transloom.llm.words import SPACED, U64, distinct, mix, shingles_of, text_slices, words_of
from transloom.operators.graphs import connected_components
from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

U32 = np.uint32
BANDS, ROWS = 24, 5
#: Documents of a bucket that are compared with each other at once.
BLOCK = 512
#: Circular shift between neighbouring coordinates.
_SHIFT = 0x61C88647

_SKETCH = "doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>"


def _scatter(shingles: np.ndarray) -> np.ndarray:
    """First permutation: places of the shingles on the 32-bit circle."""
    x = (shingles ^ (shingles >> U64(32))).astype(U32)
    x *= U32(0x85EBCA6B)
    x ^= x >> U32(16)
    return x


def _signatures(places: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Smallest value of the second permutation after each shift, for each run of places."""
    out = np.empty((len(starts), coordinates), U32)
    x, y = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.add(places, U32(k * _SHIFT & 0xFFFFFFFF), out=x)
        x *= U32(0xCC9E2D51)
        np.right_shift(x, U32(15), out=y)
        x ^= y
        x *= U32(0x1B873593)
        np.right_shift(x, U32(13), out=y)
        x ^= y
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def _band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    cut = signatures.astype(U64).reshape(len(signatures), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=U64), cut.shape[:2]).copy()
    for r in range(rows):
        key = mix(key * U64(0x9E3779B97F4A7C15) + cut[:, :, r])
    return key.view(np.int64)


def _sketcher(size: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets, SPACED)
                values, _, cuts = shingles_of(words.hashes, words.offsets, size)
                counts, ids = np.zeros(high - low, np.int64), []
                for i in range(high - low):
                    own = distinct(values[cuts[i]:cuts[i + 1]])
                    counts[i] = len(own)
                    ids.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                full = np.flatnonzero(counts)
                keys = np.zeros((0, bands), np.int64)
                if len(full):
                    keys = _band_keys(_signatures(_scatter(values), cuts[full], bands * rows), bands, rows)
                lengths = np.where(counts > 0, bands, 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[low:high], batch.column("text_key")[low:high], pa.array(counts), pa.array(ids, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(keys.ravel())),
                ], ["doc_id", "text_key", "n_shingles", "set_id", "bands"])
    return sketch


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Distinct shingles of each text."""
    out = []
    for low, high, data, offsets in text_slices(column):
        words = words_of(data, offsets, SPACED)
        values, _, cuts = shingles_of(words.hashes, words.offsets, size)
        out += [distinct(values[cuts[i]:cuts[i + 1]]) for i in range(high - low)]
    return out


def _verifier(size: int, percent: int):
    """Links of each first text with those that follow it: rows come in groups that begin with the text to compare with."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, U64)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                linked = np.zeros(part.num_rows, bool)
                for i, (leads, own) in enumerate(zip(part.column("leads").to_pylist(), _sets(part.column("text"), size))):
                    if leads:
                        first = own
                        continue
                    both = np.concatenate([first, own])
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    linked[i] = 100 * shared >= percent * (len(both) - shared)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("doc_id")], ["a", "b"]).filter(pa.array(linked))
    return verify


def _texts_of(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``doc_id, text_key`` and more; a written table) with the texts of ``keyed``.

    A bitmap of the wanted keys goes to the scan, so that few other texts are shuffled. It has 16 to 32 bits for each
    wanted row, but at most 32 MB: beyond 16 million rows it lets more texts through, which the join then drops.
    """
    bits = min(28, max(15, (16 * wanted.count()).bit_length()))
    place = F.pmod(F.col("text_key"), F.lit(1 << bits))
    page, at = F.shiftright(place, 15), F.pmod(place, F.lit(1 << 15))
    pages = wanted.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(at).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = keyed.join(F.broadcast(pages), page == F.col("page")).where(F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1)
    return likely.select("doc_id", "text_key", "text").join(wanted, ["doc_id", "text_key"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share, counted over bounded stretches of the shingles."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(at) > 1
    place = np.cumsum(common) - 1
    owner, at = owner[common[at]], place[at[common[at]]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(at, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], at[a:b] - low] = 1
        total += held @ held.T
    return total


def _block_links(size: int, percent: int):
    """Links within blocks of documents that share a bucket: each linked one with the smallest it leads to."""
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("bucket", "ascending"), ("pair", "ascending")])
        bucket, pair, node, component = (table.column(c).to_numpy() for c in ("bucket", "pair", "node", "component"))
        cuts = np.concatenate([[0], np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1, [len(bucket)]])
        found = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            own, of = node[low:high], component[low:high]
            if high - low < 2 or (of == of[0]).all():
                continue
            sets = _sets(table.column("text").slice(low, high - low), size)
            n = np.array([len(s) for s in sets])
            shared = _shared(sets)
            a, b = np.nonzero((100 * shared >= percent * (n[:, None] + n[None] - shared)) & (of[:, None] != of[None]))
            # The smallest node in reach joins the same components as all the links do.
            root = np.arange(len(own))
            while len(a):
                before = root.copy()
                np.minimum.at(root, a, root[b])
                root = root[root]
                if (root == before).all():
                    break
            moved = np.flatnonzero(root != np.arange(len(own)))
            found.append(np.stack([own[moved], own[root[moved]]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})
    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id,
    text_key, n_shingles, component_id, kept``. ``component_id`` is the smallest ``doc_id`` reachable through links,
    and ``kept`` marks its row. Words are runs without white space, A-Z lower-cased. A text with fewer words than a
    shingle has one shingle; a null or empty text has none and links with nothing. Repeated rows are copies of one
    another. A row without ``doc_id`` can't name a component: it gets that of its copies, else null, and is kept only
    if it has none. ``text_key`` is a hash of the text, to tell rows apart that share a ``doc_id``.

    Defaults: a pair at the threshold is a candidate with a probability of 0.9999.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    sketches = write_table(keyed.mapInArrow(_sketcher(shingle_words, bands, rows), _SKETCH), new_run_dir(spark, "sketches") + "/t")
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("node"), F.min_by("text_key", "doc_id").alias("text_key"),
                    F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    classes = write_table(classes, new_run_dir(spark, "classes") + "/t")
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    firsts = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("m")).where("m > 1").drop("m")
    shared = write_table(buckets.join(firsts, "bucket"), new_run_dir(spark, "buckets") + "/t")
    sizes = classes.select("node", "text_key", "n")

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs ``a < b`` whose full sets are similar enough; sizes alone rule many out."""
        a = sizes.select(F.col("node").alias("a"), F.col("text_key").alias("key_a"), F.col("n").alias("n_a"))
        b = sizes.select(F.col("node").alias("b"), F.col("text_key").alias("key_b"), F.col("n").alias("n_b"))
        fit = (pairs.distinct().join(a, "a").join(b, "b")
               .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
        fit = write_table(fit.select("a", "key_a", "b", "key_b"), new_run_dir(spark, "pairs") + "/t")
        # A text is sent once for each one that it is compared with, and that one once for every BLOCK of them.
        parts = fit.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
        dealt = fit.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
        followers = dealt.select(F.col("b").alias("doc_id"), F.col("key_b").alias("text_key"), "a", "part", F.lit(False).alias("leads"))
        leaders = dealt.select(F.col("a").alias("doc_id"), F.col("key_a").alias("text_key"), "a", "part", F.lit(True).alias("leads")).distinct()
        roles = write_table(followers.union(leaders), new_run_dir(spark, "roles") + "/t")
        grouped = _texts_of(keyed, roles).repartition("a", "part").sortWithinPartitions("a", "part", F.desc("leads"))
        return write_table(grouped.select("a", "doc_id", "leads", "text").mapInArrow(_verifier(shingle_words, percent), "a long, b long"),
                           new_run_dir(spark, "links") + "/t")

    links = verified(shared.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")))
    labels = connected_components(links)
    placed = (shared.select("bucket", "node").join(labels, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    sets = (placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("m"),
                                         F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")).where("lo < hi and m > 2"))
    # Bands that gather the same documents need one look only.
    open_buckets = sets.groupBy("members", "m").agg(F.min("bucket").alias("bucket")).withColumn("blocks", F.ceil(F.col("m") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(other, block) * F.col("blocks") + F.greatest(other, block))
    placed = write_table(placed.join(open_buckets.select("bucket", "blocks"), "bucket").select("bucket", "node", "component", F.explode(pairs).alias("pair")),
                         new_run_dir(spark, "open") + "/t")
    tasks = 1 + placed.count() // (2 * BLOCK)
    nodes = write_table(sizes.join(placed.select("node").distinct(), "node").select(F.col("node").alias("doc_id"), "text_key"), new_run_dir(spark, "nodes") + "/t")
    texts = _texts_of(keyed, nodes).dropDuplicates(["doc_id", "text_key"]).select(F.col("doc_id").alias("node"), "text")
    more = (placed.join(texts, "node").withColumn("task", F.pmod(F.xxhash64("bucket", "pair"), F.lit(tasks))).groupBy("task")
            .applyInArrow(lambda table: _block_links(shingle_words, percent)(table), "a long, b long"))
    labels = connected_components(links.union(write_table(more, new_run_dir(spark, "links") + "/t")))
    named = (classes.select("set_id", "node").join(labels, "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component")))
    # Copies share a set; the few sets are the small side, and adaptive execution splits a set that many rows share.
    out = sketches.drop("bands").join(named, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (out.withColumn("component_id", component)
            .select("doc_id", "text_key", "n_shingles", "component_id", (F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept")))
