"""Physical plans: no pair products, Python only where needed, scans read only what they use."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from transloom.operators import changes, nodes
from transloom.plans import code, corpus, mappings, migration, quality, translate, whatif
from transloom.sources.tables import Tables

JOBS = {
    "repo_profiles": corpus.repo_profiles, "detect_language": corpus.detect_language,
    "repo_churn": corpus.repo_churn, "language_trend": corpus.language_trend,
    "extract_imports": code.extract_imports, "smoke_test_plan": code.smoke_test_plan,
    "manifest_packages": code.manifest_packages, "corpus_nodes": migration.corpus_nodes,
    "map_types": migration.map_types, "generate_test_cases": migration.generate_test_cases,
    "function_signatures": migration.function_signatures, "parse_status": migration.parse_status,
    "file_skeletons": translate.file_skeletons, "translated": translate.translated,
    "map_generic_types": translate.map_generic_types, "test_summary": quality.test_summary,
    "benchmark_speedup": quality.benchmark_speedup, "flaky_test_trend": quality.flaky_test_trend,
    "final_state": whatif.final_state,
    "state_trajectory": whatif.state_trajectory, "mean_scores": whatif.mean_scores,
    "match_keywords": whatif.match_keywords, "question_recommendations": whatif.question_recommendations,
    "mapping_coverage": mappings.mapping_coverage,
}
# Jobs that parse Python source or render annotations in Python workers.
PYTHON_JOBS = {"corpus_nodes", "map_types", "generate_test_cases", "function_signatures", "parse_status",
               "file_skeletons", "translated", "map_generic_types"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pair_products_and_python_only_where_needed(spark, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir(), "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    uses_python = any(k in plan for k in ("MapInArrow", "ArrowEvalPython", "BatchEvalPython"))
    assert uses_python == (name in PYTHON_JOBS)


def test_scans_are_pruned(spark):
    base = os.path.join(data_dir(), "sf0.001")
    plan = _plan(quality.test_summary(spark, base))
    # The summary never reads the long output and error texts.
    assert "ReadSchema" in plan and "output:" not in plan and "error:" not in plan
    plan = _plan(quality.benchmark_speedup(spark, base))
    assert "measured_at" not in plan


def test_profiles_read_the_feed_once_and_shuffle_no_content(spark):
    plan = _plan(corpus.repo_profiles(spark, os.path.join(data_dir(), "sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


@pytest.mark.parametrize("job", [code.source_texts, code.manifest_texts])
def test_live_texts_take_one_reading_of_the_feed(spark, job):
    plan = _plan(job(spark, os.path.join(data_dir(), "sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_changed_files_take_one_reading_of_the_feed(spark):
    feed = Tables(spark, os.path.join(data_dir(), "sf0.001")).source_files
    moment = lambda text: F.lit(text).cast("timestamp")
    plan = _plan(changes.changed_files(feed, moment("2026-05-01"), moment("2026-06-01")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


@pytest.mark.parametrize("job", [translate.file_skeletons, translate.translated, migration.corpus_nodes, migration.translation_coverage_trend])
def test_files_are_parsed_once(spark, job):
    assert _plan(job(spark, os.path.join(data_dir(), "sf0.001"))).count("MapInArrow") == 1


@pytest.mark.parametrize("job", [translate.file_skeletons, translate.translated, migration.corpus_nodes, migration.match_idioms])
def test_the_feed_is_merged_once(spark, job):
    """Jobs that use texts several times read back what one merge of the feed wrote."""
    assert not [f for f in job(spark, os.path.join(data_dir(), "sf0.001")).inputFiles() if "source_files" in f]


@pytest.mark.parametrize("job", [migration.find_nodes, migration.import_usage, migration.migration_readiness,
                                 migration.import_closure, translate.type_declarations])
def test_jobs_that_reuse_nodes_read_them_back(spark, job):
    assert "MapInArrow" not in _plan(job(spark, os.path.join(data_dir(), "sf0.001")))


@pytest.mark.parametrize("joined", [False, True])
@pytest.mark.parametrize("parse", [nodes.python_nodes, nodes.python_classes, nodes.parse_status])
def test_files_of_one_partition_are_parsed_by_many_tasks(spark, parse, joined):
    files = [("r", f"{i}.py", "python", f"class C{i}: pass") for i in range(64)]
    texts = spark.createDataFrame(files, "repo string, path string, language string, text string").coalesce(1)
    if joined:  # such a join leaves its rows dealt by the same keys, in few partitions
        texts = texts.join(texts.select("repo", "path").hint("merge"), ["repo", "path"], "left_semi")
    parsed = parse(texts).select("path", F.spark_partition_id().alias("task")).distinct().collect()
    assert sorted(r["path"] for r in parsed) == sorted(f[1] for f in files)
    assert len({r["task"] for r in parsed}) > 4
