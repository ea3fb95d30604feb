"""Streaming jobs over the tables of a folder: each reads its table as a stream,
processes everything available, and returns the kept table.

The state of every run (progress checkpoint and kept tables) lives in a new
folder under the shared checkpoint location, or in ``root`` when given; a run
started again with the same ``root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transloom.session import ensure_utc, new_run_dir
from transloom.sources.tables import Tables
from transloom.streaming import jobs


def current_files_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return jobs.current_files_stream(spark, base, root or new_run_dir(spark, "live_stream"),
                                     glob="source_files[.]parquet")


def repo_manifest_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return jobs.repo_manifest_stream(spark, base, root or new_run_dir(spark, "manifest_stream"),
                                     glob="source_files[.]parquet")


def test_summary_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return jobs.test_summary_stream(spark, base, root or new_run_dir(spark, "tests_stream"),
                                    glob="test_outcomes[.]parquet")


def final_state_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    ensure_utc(spark)
    t = Tables(spark, base)
    return jobs.final_state_stream(spark, base, t.action_effects, t.world_variables,
                                   root or new_run_dir(spark, "state_stream"), glob="action_log[.]parquet")
