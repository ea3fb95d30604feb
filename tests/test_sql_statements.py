"""Each job equals its DuckDB statement over the same tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same
from compare import data_dir

# (plan module, job, SQL module, SQL constant)
CASES = [
    ("corpus", "live_files", "corpus_sql", "CURRENT_FILES"),
    ("corpus", "ingest_quarantine", "corpus_sql", "INGEST_QUARANTINE"),
    ("corpus", "prune_directories", "corpus_sql", "PRUNE_DIRECTORIES"),
    ("corpus", "detect_language", "corpus_sql", "DETECT_LANGUAGE"),
    ("corpus", "dependency_files", "corpus_sql", "DEPENDENCY_FILES"),
    ("corpus", "language_distribution", "corpus_sql", "LANGUAGE_DISTRIBUTION"),
    ("corpus", "repo_manifest", "corpus_sql", "REPO_MANIFEST"),
    ("corpus", "cap_per_repo", "corpus_sql", "CAP_PER_REPO"),
    ("corpus", "largest_files_topk", "corpus_sql", "LARGEST_FILES_TOPK"),
    ("corpus", "output_paths", "corpus_sql", "OUTPUT_PATHS"),
    ("corpus", "duplicate_files", "corpus_sql", "DUPLICATE_FILES"),
    ("corpus", "repo_churn", "corpus_sql", "REPO_CHURN"),
    ("corpus", "late_arrivals", "corpus_sql", "LATE_ARRIVALS"),
    ("corpus", "files_as_of", "corpus_sql", "FILES_AS_OF"),
    ("corpus", "language_trend", "corpus_sql", "LANGUAGE_TREND"),
    ("quality", "test_results_dedup", "quality_sql", "TEST_RESULTS_DEDUP"),
    ("quality", "test_summary", "quality_sql", "TEST_SUMMARY"),
    ("quality", "latest_test_status", "quality_sql", "LATEST_TEST_STATUS"),
    ("quality", "flaky_tests", "quality_sql", "FLAKY_TESTS"),
    ("quality", "error_classes_topk", "quality_sql", "ERROR_CLASSES_TOPK"),
    ("quality", "test_pass_rate_weekly", "quality_sql", "TEST_PASS_RATE_WEEKLY"),
    ("quality", "flaky_test_trend", "quality_sql", "FLAKY_TEST_TREND"),
    ("quality", "write_results_json", "quality_sql", "WRITE_RESULTS_JSON"),
    ("quality", "benchmark_speedup", "quality_sql", "BENCHMARK_SPEEDUP"),
    ("quality", "repo_speedup_summary", "quality_sql", "REPO_SPEEDUP_SUMMARY"),
    ("whatif", "clean_log", "whatif_sql", "ACTION_LOG_CLEAN"),
    ("whatif", "action_deltas", "whatif_sql", "ACTION_DELTAS"),
    ("whatif", "final_state", "whatif_sql", "FINAL_STATE"),
    ("whatif", "state_trajectory", "whatif_sql", "STATE_TRAJECTORY"),
    ("whatif", "scorecard", "whatif_sql", "SCORECARD"),
    ("whatif", "drop_one_action", "whatif_sql", "DROP_ONE_ACTION"),
    ("quality", "run_regressions", "quality_sql", "RUN_REGRESSIONS"),
    ("whatif", "scenario_spread", "whatif_sql", "SCENARIO_SPREAD"),
    ("whatif", "match_keywords", "whatif_sql", "MATCH_KEYWORDS"),
    ("mappings", "resolved_mappings", "mappings_sql", "EFFECTIVE_MAPPINGS"),
    ("mappings", "lookup_conflicts", "mappings_sql", "LOOKUP_CONFLICTS"),
    ("mappings", "mapping_coverage", "mappings_sql", "MAPPING_COVERAGE"),
]

EXTRA_CASES: list[tuple[str, str, str, str]] = []


def _cases():
    return CASES + EXTRA_CASES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,job,sql_mod,const", _cases(), ids=[c[1] for c in _cases()])
def test_job_equals_statement(spark, folder, plan, job, sql_mod, const):
    base = os.path.join(data_dir(), folder)
    fn = getattr(importlib.import_module(f"transloom.plans.{plan}"), job)
    sql = getattr(importlib.import_module(f"transloom.plans.{sql_mod}"), const)
    n = assert_same(fn(spark, base), base, sql)
    assert n >= 0
