"""Readable one-line summaries of run, test, benchmark and ranking rows.

Lines are built with ``format_string`` on rounded values, so they are stable
text (rounding happens before formatting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_text(runs: DataFrame, tests: DataFrame, benchmarks: DataFrame, rankings: DataFrame) -> DataFrame:
    """``kind, key, text`` rows: one per repository run, test summary, benchmark and scenario."""
    r = runs.select(F.lit("run").alias("kind"), F.col("repo").alias("key"), F.format_string(
        "%s: %d of %d files translated (%s%%), %d failed, %d skipped", "repo", "files_translated",
        "files_parsed", F.round("success_rate", 1).cast("string"), "files_failed", "files_skipped").alias("text"))
    t = tests.filter(F.col("level") == "repo").select(
        F.lit("tests").alias("kind"), F.col("repo").alias("key"), F.format_string(
            "%s: %d of %d tests passed (%s%%), %d failed", "repo", "passed", "total",
            F.round("pass_rate", 1).cast("string"), "failed").alias("text"))
    b = benchmarks.select(
        F.lit("benchmark").alias("kind"), F.concat_ws("/", "repo", "function_name").alias("key"),
        F.format_string("%s: target is %s (%sx; source %s ms, target %s ms)", "function_name", "verdict",
                        F.when(F.col("speedup") == float("inf"), F.lit("inf"))
                        .otherwise(F.round("speedup", 2).cast("string")),
                        F.round("source_ms", 3).cast("string"), F.round("target_ms", 3).cast("string")).alias("text"))
    s = rankings.select(
        F.lit("scenario").alias("kind"), F.col("scenario").alias("key"), F.format_string(
            "#%d %s: overall score %s%s", "rank", F.initcap(F.regexp_replace("scenario", "_", " ")),
            F.col("score").cast("string"),
            F.when(F.col("is_best"), F.lit(" (recommended)")).when(F.col("is_worst"), F.lit(" (least favourable)"))
            .otherwise(F.lit(""))).alias("text"))
    return r.unionByName(t).unionByName(b).unionByName(s)
