"""Benchmark analytics: per-function source and target means, speedups and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transloom.functions.text import strip_ws

# Iterations per side that count towards its mean.
MAX_ITERATIONS = 10


def benchmark_speedup(timings: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Mean of the first iterations of each side, their ratio and a verdict.

    The first ``max_iterations`` rows per side (by iteration, then timing_id) are
    picked with a ranking window; Spark's group limit cuts each group before the
    sort, so a heavily measured function costs no more than ``max_iterations``
    rows per side downstream. A zero target time gives an infinite speedup.
    """
    t = timings.select("repo", "function_name", F.lower(strip_ws(F.col("side"))).alias("side"),
                       "iteration", "timing_id", "time_ms")
    t = t.filter(F.col("side").isin("source", "target") & F.col("time_ms").isNotNull())
    w = Window.partitionBy("repo", "function_name", "side").orderBy("iteration", "timing_id")
    firsts = t.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= max_iterations)
    agg = firsts.groupBy("repo", "function_name").agg(
        F.coalesce(F.avg(F.when(F.col("side") == "source", F.col("time_ms"))), F.lit(0.0)).alias("source_ms"),
        F.coalesce(F.avg(F.when(F.col("side") == "target", F.col("time_ms"))), F.lit(0.0)).alias("target_ms"))
    speedup = F.when(F.col("target_ms") == 0.0, F.lit(float("inf"))).otherwise(
        F.col("source_ms") / F.col("target_ms"))
    return (agg.withColumn("speedup", speedup)
            .withColumn("verdict", F.when(F.col("speedup") > 1.0, F.lit("faster")).otherwise(F.lit("slower"))))


def repo_speedup_summary(speedups: DataFrame) -> DataFrame:
    """Per repository: functions, faster, slower, infinite and the geometric-mean speedup."""
    finite = (F.col("speedup") > 0.0) & (F.col("speedup") < F.lit(float("inf")))
    return speedups.groupBy("repo").agg(
        F.count(F.lit(1)).alias("functions"),
        F.count_if(F.col("verdict") == "faster").alias("faster"),
        F.count_if(F.col("verdict") == "slower").alias("slower"),
        F.count_if(F.col("speedup") == F.lit(float("inf"))).alias("infinite"),
        F.exp(F.avg(F.when(finite, F.log(F.col("speedup"))))).alias("geo_mean_speedup"))
