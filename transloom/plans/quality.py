"""Jobs over test outcomes and benchmark timings.

Each job takes a session and the folder holding the input tables. Jobs that
publish a table write it under a new folder of the shared checkpoint location
and return the table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transloom.operators import bench, outcomes
from transloom.session import ensure_utc, new_run_dir
from transloom.sources.results_json import write_run_documents
from transloom.sources.sinks import write_table
from transloom.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, base)


def deduped_results(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated results, computed (not written): the input of the summaries."""
    return outcomes.test_results_dedup(_tables(spark, base).test_outcomes)


def test_results_dedup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One result per (run, file, case), written as the results table."""
    out = out_dir or new_run_dir(spark, "test_results")
    return write_table(deduped_results(spark, base), f"{out}/results")


def test_summary(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.test_summary(deduped_results(spark, base))


def latest_test_status(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every case's latest status, written to the case status table."""
    out = out_dir or new_run_dir(spark, "case_status")
    status = outcomes.latest_test_status(_tables(spark, base).test_outcomes)
    return write_table(status, f"{out}/status")


def flaky_tests(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.flaky_tests(deduped_results(spark, base))


def error_classes_topk(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return outcomes.error_classes_topk(deduped_results(spark, base), k)


def test_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.test_time_quantiles(deduped_results(spark, base))


def test_pass_rate_weekly(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.test_pass_rate_weekly(deduped_results(spark, base))


def write_results_json(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per run and return the per-run totals read back."""
    out = folder or f"{new_run_dir(spark, 'results_json')}/runs"
    docs = write_run_documents(outcomes.run_results(deduped_results(spark, base)), out)
    return docs.select("run_id", "repo", "total", "passed", "failed", "pass_rate")


def benchmark_speedup(spark: SparkSession, base: str) -> DataFrame:
    return bench.benchmark_speedup(_tables(spark, base).bench_timings)


def repo_speedup_summary(spark: SparkSession, base: str) -> DataFrame:
    return bench.repo_speedup_summary(benchmark_speedup(spark, base))



def flaky_test_trend(spark: SparkSession, base: str) -> DataFrame:
    """Weekly flaky-case share per repository, to see whether a migration stabilises its tests."""
    return outcomes.flaky_test_trend(deduped_results(spark, base))


def run_regressions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """What each test run broke or fixed. The broken cases are written to ``<out_dir>/broken``, by default a new shared folder."""
    out, t = out_dir or new_run_dir(spark, "regressions"), _tables(spark, base)
    compared = write_table(outcomes.compared_cases(t.test_outcomes, deduped_results(spark, base)), f"{out}/compared")
    write_table(outcomes.broken_cases(compared), f"{out}/broken")
    return outcomes.run_regressions(compared)
