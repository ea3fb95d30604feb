"""Jobs over the file change feed: the live file set and the per-file and per-repo profiles.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Jobs that publish a table write it under a new folder of the shared
checkpoint location and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transloom.operators import changes, files
from transloom.session import ensure_utc, new_run_dir
from transloom.sources.sinks import write_table
from transloom.sources.tables import Tables

# Moment used by the point-in-time job when none is given.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _feed(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return Tables(spark, base).source_files


def live_files(spark: SparkSession, base: str) -> DataFrame:
    """The live file set, computed (not written): the input of jobs that read content."""
    return changes.current_files(_feed(spark, base))


def live_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Paths and sizes of the live file set: the input of jobs that read no content."""
    return changes.live_sizes(_feed(spark, base))


def current_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the live file set; write it and the quarantined rows."""
    feed = _feed(spark, base)
    out = out_dir or new_run_dir(spark, "current_files")
    write_table(changes.ingest_quarantine(feed), f"{out}/quarantine")
    return write_table(changes.current_files(feed), f"{out}/current")


def ingest_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows failing validation, written to a quarantine table."""
    out = out_dir or new_run_dir(spark, "quarantine")
    return write_table(changes.ingest_quarantine(_feed(spark, base)), f"{out}/quarantine")


def fingerprint_files(spark: SparkSession, base: str) -> DataFrame:
    return files.fingerprint_files(live_files(spark, base))


def prune_directories(spark: SparkSession, base: str) -> DataFrame:
    return files.prune_directories(live_sizes(spark, base)).select("repo", "path")


def detect_language(spark: SparkSession, base: str, language: str | None = None) -> DataFrame:
    return files.detect_language(live_sizes(spark, base), language).select("repo", "path", "language")


def dependency_files(spark: SparkSession, base: str) -> DataFrame:
    return files.dependency_files(live_sizes(spark, base)).select("repo", "path", "manifest")


def language_distribution(spark: SparkSession, base: str) -> DataFrame:
    return files.language_distribution(live_sizes(spark, base))


def repo_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Repository profiles, computed (not written)."""
    return files.repo_manifest(live_sizes(spark, base))


def repo_manifest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Profile every repository and write the manifest table."""
    out = out_dir or new_run_dir(spark, "repo_manifest")
    return write_table(files.repo_manifest(live_sizes(spark, base)), f"{out}/manifest")


def repo_churn(spark: SparkSession, base: str) -> DataFrame:
    return changes.repo_churn(_feed(spark, base))


def files_as_of(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return changes.current_files(_feed(spark, base), as_of=F.lit(as_of))


def late_arrivals(spark: SparkSession, base: str, threshold_s: float = 86400.0) -> DataFrame:
    return changes.late_arrivals(_feed(spark, base), threshold_s)


def language_trend(spark: SparkSession, base: str) -> DataFrame:
    return changes.language_trend(_feed(spark, base))


def cap_per_repo(spark: SparkSession, base: str, n: int = 500) -> DataFrame:
    return files.cap_per_repo(live_sizes(spark, base), n)


def output_paths(spark: SparkSession, base: str, target_lang: str = "rust") -> DataFrame:
    return files.output_paths(live_sizes(spark, base), target_lang)


def largest_files_topk(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return files.largest_files_topk(live_sizes(spark, base), k)


def file_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return files.file_size_quantiles(live_sizes(spark, base))


def duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    return files.duplicate_files(live_files(spark, base))
