"""Scores, rankings, quantiles, exports, translation outputs and streams, checked by their rules."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from compare import assert_same, duck
from compare import data_dir
from transloom.plans import (code, corpus_sql, migration, quality, quality_sql,
                             translate, whatif, whatif_sql)


def _base(folder="sf0.01"):
    return os.path.join(data_dir(), folder)


def _exact_means(base):
    """Mean scores per scenario and metric, computed with Python decimals from the raw tables."""
    d = lambda x: Decimal(repr(float(x)))
    clean = duck(base, f"WITH {whatif_sql.CLEAN_CTE} SELECT scenario, run_id, action, intensity FROM clean")
    eff = duck(base, "SELECT action, variable, sum(delta) AS u FROM (SELECT DISTINCT * FROM action_effects) GROUP BY ALL")
    world = {r.variable: d(r.initial_value) for r in duck(base, "SELECT * FROM world_variables").itertuples()}
    metrics = list(duck(base, "SELECT * FROM metric_defs").itertuples())
    effects = {}
    for r in eff.itertuples():
        effects.setdefault(r.action, []).append((r.variable, d(r.u)))
    runs, totals = set(), {}
    for r in clean.itertuples():
        runs.add((r.scenario, r.run_id))
        for var, u in effects.get(r.action, []):
            k = (r.scenario, r.run_id, var)
            totals[k] = totals.get(k, Decimal(0)) + Decimal(repr(float(u * d(r.intensity))))
    scores = {}
    for sc, run in runs:
        ms = []
        for m in metrics:
            has = (sc, run, m.variable) in totals or m.variable in world
            x = world.get(m.variable, Decimal(0)) + totals.get((sc, run, m.variable), Decimal(0)) if has else d(m.default_value)
            s = d(m.intercept) + d(m.slope) * Decimal(repr(float(x)))
            if m.lower_bound is not None and not math.isnan(m.lower_bound) and s < d(m.lower_bound):
                s = d(m.lower_bound)
            ms.append(s)
            scores.setdefault((sc, m.metric), []).append(s)
        scores.setdefault((sc, "overall"), []).append(sum(ms) / len(ms))
    q = Decimal("0.01")
    return {k: (float((sum(v) / len(v)).quantize(q, rounding=ROUND_HALF_UP)), len(v)) for k, v in scores.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mean_scores_and_ranking(spark, folder):
    base = _base(folder)
    want = _exact_means(base)
    got = {(r.scenario, r.metric): (r.mean_score, r.runs) for r in whatif.mean_scores(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (m, n) in want.items():
        assert got[k][1] == n and abs(got[k][0] - m) < 1e-9, (k, got[k], m)
    overall = sorted(((m, s) for (s, metric), (m, _) in want.items() if metric == "overall"),
                     key=lambda x: (-x[0], x[1].encode()))
    ranks = {r.scenario: (r.rank, r.is_best, r.is_worst) for r in whatif.rank_scenarios(spark, base).collect()}
    for i, (_, s) in enumerate(overall, start=1):
        assert ranks[s] == (i, i == 1, i == len(overall))


def test_question_recommendations(spark):
    base = _base()
    tags = {r.question_id: r.action for r in whatif.match_keywords(spark, base).collect()}
    clean = duck(base, f"WITH {whatif_sql.CLEAN_CTE} SELECT DISTINCT scenario, action FROM clean")
    means = {r.scenario: r.mean_score for r in whatif.mean_scores(spark, base).collect() if r.metric == "overall"}
    uses = {}
    for r in clean.itertuples():
        uses.setdefault(r.action, set()).add(r.scenario)
    got = {r.question_id: (r.action, r.scenario, r.score) for r in whatif.question_recommendations(spark, base).collect()}
    assert set(got) == {q for q, a in tags.items() if a is not None}
    for q, (a, s, score) in got.items():
        cands = sorted(((-means[x], x.encode(), x) for x in uses.get(a, ()) if x in means))
        if not cands:
            assert s is None and score is None
        else:
            assert s == cands[0][2] and score == means[s]


def _check_rank_bounds(values, got, qs):
    vals = sorted(values)
    n = len(vals)
    for q, g in zip(qs, got):
        target = math.ceil(q * n)
        lo, hi = target - 0.01 * n, target + 0.01 * n
        ranks = [i + 1 for i, v in enumerate(vals) if v == g]
        assert ranks and any(lo <= r <= hi for r in ranks), (q, g)


def test_test_time_quantiles(spark):
    base = _base()
    d = duck(base, f"WITH {quality_sql.DEDUP_CTE} SELECT repo, time_ms FROM dedup WHERE time_ms IS NOT NULL")
    per = {}
    for r in d.itertuples():
        per.setdefault(r.repo, []).append(r.time_ms)
    got = quality.test_time_quantiles(spark, base).collect()
    assert {r.repo for r in got} == set(per)
    for r in got:
        assert r.n == len(per[r.repo])
        _check_rank_bounds(per[r.repo], [r.p50, r.p90, r.p99], [0.5, 0.9, 0.99])


def test_nodes_json_round_trip(spark):
    base = _base("sf0.001")
    nodes_df = migration.python_nodes(spark, base)
    cols = ["repo", "path", "node_id", "parent_id", "last_id", "ordinal", "depth", "kind", "name",
            "docstring", "type_name", "value", "line", "is_async", "level", "error"]
    back = migration.nodes_from_json(spark, base)
    a = sorted(tuple(r[c] for c in cols) + (tuple(r.import_names or ()), tuple(r.bases or ()))
               for r in nodes_df.collect())
    b = sorted(tuple(r[c] for c in cols) + (tuple(r.import_names or ()), tuple(r.bases or ()))
               for r in back.collect())
    assert a == b


def test_nodes_from_json_defaults(spark):
    from transloom.operators import nodes
    # Made-up documents for the test: a missing kind, an invented kind and broken JSON.
    docs = spark.createDataFrame([
        ("r/x", "a.py", '{"name": "m", "children": [{"kind": "banana", "children": []}]}'),
        ("r/x", "b.py", "{not json"),
    ], "repo string, path string, document string")
    rows = {(r.path, r.node_id): (r.kind, r.error) for r in nodes.nodes_from_json(docs).collect()}
    assert rows[("a.py", 0)] == ("module", None)
    assert rows[("a.py", 1)] == ("unknown", None)
    assert rows[("b.py", 0)][0] == "module" and rows[("b.py", 0)][1] is not None


def test_write_results_json_round_trip(spark, tmp_path):
    base = _base()
    folder = str(tmp_path / "runs")
    got = quality.write_results_json(spark, base, folder=folder)
    assert_same(got, base, quality_sql.WRITE_RESULTS_JSON)
    back = spark.read.json(folder)
    assert back.count() == got.count()


def _split(spark, base, table, folder, parts, order):
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    df.repartition(parts).sortWithinPartitions(order).write.parquet(folder)
    return folder


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_streams_in_batches_with_restart(spark, tmp_path, folder_name):
    from transloom.streaming import jobs
    base = _base(folder_name)
    feed = _split(spark, base, "source_files", str(tmp_path / "feed"), 4, "ingested_at")
    root = str(tmp_path / "live")
    # A first run over half the batches, then a restart that processes the rest.
    jobs.current_files_stream(spark, feed, root, files_per_trigger=1)
    assert_same(jobs.read_live(spark, root), base, corpus_sql.CURRENT_FILES)
    root2 = str(tmp_path / "profiles")
    assert_same(jobs.repo_manifest_stream(spark, feed, root2, files_per_trigger=1), base, corpus_sql.REPO_MANIFEST)
    # Running again from the same checkpoint processes nothing new and changes nothing.
    assert_same(jobs.repo_manifest_stream(spark, feed, root2, files_per_trigger=1), base, corpus_sql.REPO_MANIFEST)
    outcomes = _split(spark, base, "test_outcomes", str(tmp_path / "outcomes"), 3, "result_id")
    assert_same(jobs.test_summary_stream(spark, outcomes, str(tmp_path / "tests"), files_per_trigger=1),
                base, quality_sql.TEST_SUMMARY)
    log = _split(spark, base, "action_log", str(tmp_path / "log"), 3, "logged_at")
    t = spark.read.parquet(os.path.join(base, "action_effects.parquet"))
    w = spark.read.parquet(os.path.join(base, "world_variables.parquet"))
    assert_same(jobs.final_state_stream(spark, log, t, w, str(tmp_path / "state"), files_per_trigger=1),
                base, whatif_sql.FINAL_STATE)


def test_stream_restart_and_replay(spark, tmp_path):
    """Files arriving between runs, and a batch replayed after a lost commit, leave the result exact."""
    import shutil
    from transloom.streaming import jobs
    base = _base("sf0.01")
    staged = _split(spark, base, "source_files", str(tmp_path / "staged"), 4, "ingested_at")
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    feed = tmp_path / "feed"
    feed.mkdir()
    root = str(tmp_path / "live")
    for f in files[:2]:
        shutil.copy(os.path.join(staged, f), feed / f)
    jobs.repo_manifest_stream(spark, str(feed), root, files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(staged, f), feed / f)
    jobs.repo_manifest_stream(spark, str(feed), root, files_per_trigger=1)
    # Forget the last commit: the restarted query runs that batch again with the same id.
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    got = jobs.repo_manifest_stream(spark, str(feed), root, files_per_trigger=1)
    assert_same(got, base, corpus_sql.REPO_MANIFEST)
    assert_same(jobs.read_live(spark, root), base, corpus_sql.CURRENT_FILES)


def test_stream_compaction(spark, tmp_path, monkeypatch):
    """With a snapshot every two batches, the kept tables still equal the batch results."""
    from transloom.streaming import jobs, versioned
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 2)
    base = _base("sf0.01")
    feed = _split(spark, base, "source_files", str(tmp_path / "feed"), 5, "ingested_at")
    root = str(tmp_path / "profiles")
    assert_same(jobs.repo_manifest_stream(spark, feed, root, files_per_trigger=1), base, corpus_sql.REPO_MANIFEST)
    assert os.path.isdir(os.path.join(root, "live", "snapshots"))
    assert_same(jobs.read_live(spark, root), base, corpus_sql.CURRENT_FILES)
    # Replaying the last snapshot batch after a lost commit changes nothing.
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert_same(jobs.repo_manifest_stream(spark, feed, root, files_per_trigger=1), base, corpus_sql.REPO_MANIFEST)
