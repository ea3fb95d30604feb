"""Corpus operators against plain versions of what they compute. All texts, secrets and vectors are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transloom.llm import benchmark_leaks, id_coder, id_files, licenses, near_dups, packing, secrets, sharding, toxicity, vector_near_dups
from transloom.llm.tokens import default_vocabulary, encoder

DOCS = "doc_id long, text string, score string, row string, shard string"
WORDS = [a + b + c for a in ("ba", "ko", "ti", "wé") for b in ("lu", "mer", "sa", "x") for c in ("n", "do", "pi", "")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, shared passages, repeated rows, nulls, empty and very long texts; columns named like results."""
    rng = random.Random(5)
    base = [_text(rng, n) for n in (3, 40, 120, 300, 4000)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20 + i, base[3]) for i in range(8)]
    for i in range(12):
        words = base[2].split()
        words[rng.randrange(len(words))] = f"new{i}"
        rows.append((40 + i, " ".join(words)))
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "one"), (None, base[3]), (None, None), (64, "  ONE "), (2, base[2]), (65, "\x00 \x01 é" + base[1] + "ÉÀ")]
    rows += [(70 + i, _text(rng, 30) + " " + base[1] + " " + _text(rng, 30)) for i in range(4)]
    return spark.createDataFrame([(d, t, "s", "r", "h") for d, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(corpus, nothing):
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    sets = []
    for _, text in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    smallest = {r: min((d for k, (d, _) in enumerate(rows) if root[k] == r and d is not None), default=None) for r in root}
    want = Counter((d, len(s), smallest[root[i]]) for i, ((d, _), s) in enumerate(zip(rows, sets)))
    got = near_dups.near_duplicates(corpus, 2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert near_dups.near_duplicates(nothing).count() == 0


def _without_repeats(rows: list[tuple[int | None, bytes]]) -> Counter:
    """Id, length and what stays of each text, by looking up every string of 50 bytes."""
    last = 1 << 62
    least: dict[bytes, int] = {}
    for doc, data in rows:
        for i in range(len(data) - 49):
            least[data[i:i + 50]] = min(least.get(data[i:i + 50], last + 1), last if doc is None else doc)
    want = Counter()
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if least[data[i:i + 50]] < (last if doc is None else doc):
                gone[i:i + 50] = True
        want[doc, len(data), bytes(b for b, g in zip(data, gone) if not g)] += 1
    return want


def test_packing_keeps_every_id_once_and_in_order(corpus, nothing):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    want = Counter((r.doc_id, np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for r in corpus.collect())
    pieces = sorted(packing.pack_documents(corpus, default_vocabulary(), 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    got, open_, filled = Counter(), b"", Counter()
    for r in pieces:
        assert r.offset == filled[r.sequence_id] and r.start == len(open_) // 4 and r.length == len(r.ids) // 4 > 0
        filled[r.sequence_id] += r.length
        open_ += r.ids
        if len(open_) // 4 == r.doc_tokens:
            got[r.doc_id, open_] += 1
            open_ = b""
    assert got == want and max(filled.values()) <= 256
    assert packing.pack_documents(nothing, default_vocabulary()).count() == 0


def test_remembered_pieces_have_the_ids_of_whole_texts():
    letters = [chr(c) for c in range(33, 0x260)]
    texts = [" ".join(f"x{c}y {c}, Q{c}" for c in letters), " ".join(f"a{chr(c)}." for c in range(33, 0x600)), "", None,
             "Don't. it's, 12. a1. a.. b., ?! H\u0331a. İ, ΣΑΣ. ẞ ǰ. <|endoftext|>. x<|endoftext|>, \x01. \t x\ty. \xa0z.", "word Word word, WORD?\nword"]
    encode = encoder(default_vocabulary())
    whole = [np.array(encode.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode(pa.array(["before", *texts]).slice(1)) == whole


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(50):
        places = sorted(rng.sample(range(1, 40), 12)) + [40]
        costs = [rng.choice((0, 2, 9)) for _ in places]
        if max(b - a for a, b in zip([0, *places], places)) > 10:
            continue
        best = {0: 0}
        for place, cost in zip(places, costs):
            best[place] = min(best[p] + 10 - (place - p) + cost for p in best if place - p <= 10)
        cuts = packing.cut_windows(places, costs, 10)
        assert sum(10 - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts)) == best[40]


def test_id_files_round_trip(corpus, nothing, spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1])) for r in corpus.collect())
    id_files.write_id_files(corpus, str(tmp_path / "ids"), default_vocabulary())
    got = sorted(id_files.read_id_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    keys = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys) and [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    id_files.write_id_files(nothing, str(tmp_path / "none"), default_vocabulary())
    assert id_files.read_id_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_ids_are_noticed():
    coded = id_coder.encode_ids(np.arange(9000) % 700)
    assert (id_coder.decode_ids(coded) == np.arange(9000) % 700).all()
    broken = bytearray(coded.data)
    broken[40] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode_ids(coded._replace(data=bytes(broken)))


def test_benchmark_leaks(corpus, spark):
    rng = random.Random(9)
    items = [(i, _text(rng, n)) for i, n in enumerate((15, 30, 30, 59))] + [(4, None), (5, ""), (None, "x y z"), (6, "one")]
    edited = items[3][1].split()
    edited[0] = edited[-1] = "other"
    docs = [(100, "Some! " + items[0][1].upper() + ". end"), (101, _text(rng, 200) + " " + items[1][1] + "\n" + items[2][1]), (102, " ".join(edited)),
            (103, " ".join(items[1][1].split()[:15]))]
    table = corpus.select("doc_id", "text").union(spark.createDataFrame(docs, "doc_id long, text string"))
    found = benchmark_leaks.benchmark_leaks(table, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    got = {(r.doc_id, r.item_id) for r in found.select("row.doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.item_id").collect()}
    assert got == {(100, 0), (101, 1), (101, 2), (102, 3), (63, 6), (64, 6)}


def test_secrets(corpus, nothing, spark):
    rng = random.Random(2)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    keys = [draw("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 40) for _ in range(60)]
    known = [(i, f"{_text(rng, 50)} api_key = '{k}' {_text(rng, 20)} some_long_identifier_name_2") for i, k in enumerate(keys[:50])]
    model = secrets.fit_markov(spark.createDataFrame(known, "doc_id long, text string").union(corpus.select("doc_id", "text")))
    hexes, access = draw("0123456789abcdef", 24), "AKIA" + draw("ABCDEFGH234567", 16)
    texts = [f"é password: {keys[50]}", f"see {hexes} and {access}", f"the value {keys[51]} alone", "secret: token: short", "a_rather_long_identifier_of_version_2", None]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, masked int")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in secrets.find_secrets(docs, model, ["doc_id"]).select("row.doc_id", "spans").collect()}
    assert got == {0: [("assign", f"password: {keys[50]}")], 1: [("hex", hexes), ("access", access)], 2: [("random", keys[51])], 3: [], 4: [], 5: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, model).collect()}
    assert masked == {0: "é [SECRET]", 1: "see [SECRET] and [SECRET]", 2: "the value [SECRET] alone", **{i: texts[i] for i in (3, 4, 5)}}
    assert secrets.find_secrets(nothing, secrets.fit_markov(nothing)).count() == 0

    letters, path = draw("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 24), "/balun/komerdo/tisapi/koludo/" * 3
    finder = secrets.SecretFinder(model)
    found = lambda text: [(kind, text[a:b]) for a, kind, b in finder.spans(text)]
    assert found(f"the value {letters} alone") == [("random", letters)]
    assert found(path + keys[52]) == [("random", keys[52])]
    assert found(path + keys[53] + path + letters + path) == [("random", keys[53]), ("random", letters)]
    assert found(f"{access}/{keys[54]}") == [("access", access), ("random", "/" + keys[54])]
    assert found(path) == found("balunkomerdotisapikoludo " + "=" * 40) == []


def test_toxicity_of_held_out_texts(spark, nothing):
    rng = random.Random(4)
    bad = ["grobbelin", "snarfwit", "mukkhead"]
    rows = []
    for i in range(600):
        words = _text(rng, 60).split()
        if i % 5 == 0:
            words[10], words[30], words[50] = (rng.choice(bad) for _ in range(3))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 400 or doc_id >= 900"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model, ["doc_id"]).select("row.doc_id", "score").collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= toxicity.REJECT) == (label == 1) for i, _, label in rows[400:])
    terms, weights = model.vocabulary.vector(*next(model.vocabulary.found(table.where("doc_id = 405").select("text").toArrow().column("text"))))
    every = np.zeros(len(model.examples.ids))
    for (term, block), (places, values) in model.examples.postings.items():
        if term in terms:
            every[block * toxicity.BLOCK + places] += weights[list(terms).index(term)] * values
    assert np.allclose(np.sort(every)[::-1][:toxicity.NEIGHBOURS], model.examples.nearest(terms, weights)[1])
    empty = toxicity.fit_toxicity(nothing, nothing.withColumn("label", F.lit(1)))
    assert toxicity.score_toxicity(nothing, empty).count() == 0


def test_license_notices(corpus, nothing, spark):
    texts = ["x " * 150 + "Licensed under CC-BY NC 4.0 all\nrights reserved. All Rights Reserved", "general publicé license", "license public general", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(corpus.select("doc_id", "text"))
    got = {r.doc_id: r for r in licenses.license_notices(docs).where("doc_id < 4 and size(matches) > 0").collect()}
    assert list(got) == [0] and got[0].n_words == 163
    assert {m.label: sorted(m.places) for m in got[0].matches} == {"cc-by": [152], "reserved": [157, 160], "cc-by-nc": []}
    assert licenses.license_notices(docs).count() == docs.count() and licenses.license_notices(nothing).count() == 0


def test_shards_follow_keys_and_weights(corpus, nothing, spark):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"))
    rows = sharding.assign_shards(many, "doc_id", [1, 1, 2], [1, 1, 2, 1]).toPandas()
    assert set(rows["grown_shard"][rows["grown_shard"] != rows["shard"]]) == {3}
    assert np.allclose(rows["shard"].value_counts(normalize=True).sort_index(), [0.25, 0.25, 0.5], atol=0.02)
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.assign_shards(corpus, "doc_id", [1.0] * 4).count() == corpus.count()
    assert sharding.assign_shards(nothing, "doc_id", [1.0]).count() == 0


@pytest.mark.parametrize("cluster_rows, block_rows", [(1000, 8192), (300, 400)])
def test_vector_links_are_right_and_nearly_all_found(spark, monkeypatch, cluster_rows, block_rows):
    monkeypatch.setattr(vector_near_dups, "CLUSTER_ROWS", cluster_rows)
    monkeypatch.setattr(vector_near_dups, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3500, 32))
    x[1000:1400] = x[0] + 0.15 * rng.normal(size=(400, 32))
    x[1400:2000] = x[400:1000] + 0.2 * rng.normal(size=(600, 32))
    x[2000:2050] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (9005, [1.0, 2.0]), (None, None)]
    got = vector_near_dups.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).toPandas()
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links, root = near.sum(axis=1) - 1, np.arange(len(near))
    while (lower := np.where(near, root, len(root)).min(axis=1)).tolist() != root.tolist():
        root = lower
    found = got[got.vec_id < 9000].set_index("vec_id").n_links.sort_index().to_numpy()
    assert len(got) == 3507 and (found <= links).all() and found.sum() >= 0.99 * links.sum() > 1000
    assert (got[got.vec_id >= 9000].n_links == 0).all() and got[got.vec_id >= 9000].kept.all()
    components = got[got.vec_id < 9000].set_index("vec_id").component_id.sort_index().to_numpy()
    assert (components >= root).all() and (components == root).mean() > 0.99
    audited = got[(got.vec_id < 9000) & got.exact_links.notna()]
    assert 300 < len(audited) < 800 and (audited.exact_links == links[audited.vec_id.astype(int)]).all()


def test_no_vectors(spark):
    assert vector_near_dups.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_texts_are_found_by_their_keys(spark):
    rows = [(i, f"text {i}") for i in range(3000)] + [(7, "text 7"), (8, "another text"), (9, None)]
    keyed = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_key", F.xxhash64("text"))
    wanted = keyed.where("doc_id % 100 = 7 and text is not null").distinct().select("doc_id", "text_key", F.lit("x").alias("role"))
    got = near_dups._texts_of(keyed, wanted).collect()
    assert Counter((r.doc_id, r.text, r.role) for r in got) == Counter((i, t, "x") for i, t in rows if i % 100 == 7)
    assert near_dups._texts_of(keyed, wanted.where("false")).count() == 0


def test_labelled_texts_are_bounded(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    assert toxicity.labelled_texts(docs, labels).count() == 4000
    some = toxicity.labelled_texts(docs, labels, most=1000)
    assert 850 < some.count() < 1150
    assert some.where("text <> concat('text ', doc_id) or label <> doc_id % 2").count() == 0
    assert toxicity.labelled_texts(docs, labels.where("false")).count() == 0
