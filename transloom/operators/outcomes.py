"""Test outcome analytics: de-duplicated results, summaries, flaky cases and trends.

Raw reports may repeat a case; the latest report (by ``finished_at``, then
``result_id``) stands for it. Choosing it is a ``max`` of a struct, which Spark
aggregates partially on each partition before the shuffle, so a case reported a
thousand times moves one row per partition, not a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transloom.functions.text import iso_week_start, strip_ws

CASE_KEY = ["run_id", "repo", "path", "case_no"]
RESULT_COLUMNS = ["run_id", "repo", "path", "case_no", "result_id", "case_name", "passed",
                  "error", "output", "time_ms", "finished_at"]


def _latest(cols: list[str]) -> Column:
    """The struct of ``cols`` from the report with the latest finished_at, then result_id."""
    return F.max(F.struct(F.col("finished_at").alias("_f"), F.col("result_id").alias("_r"),
                          *[F.col(c) for c in cols]))


def test_results_dedup(outcomes: DataFrame) -> DataFrame:
    """One result per (run, file, case): the latest report, with the number merged."""
    carried = [c for c in RESULT_COLUMNS if c not in CASE_KEY]
    agg = outcomes.groupBy(*CASE_KEY).agg(_latest(carried).alias("w"),
                                          F.count(F.lit(1)).alias("n_reports"))
    return agg.select(*CASE_KEY, *[F.col(f"w.{c}").alias(c) for c in carried], "n_reports")


def pass_rate(passed: Column, total: Column) -> Column:
    """100 * passed / total as a double; 0.0 when there are no results."""
    return F.coalesce(F.try_divide(passed.cast("double") * F.lit(100.0), total.cast("double")),
                      F.lit(0.0))


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("total"), F.count_if(F.col("passed")).alias("passed")]


def test_summary(results: DataFrame) -> DataFrame:
    """Totals per file and per repository in one pass, with ``rollup``.

    ``rollup(repo, path)`` yields the file rows, the repository subtotals and a
    grand total; the grand total is dropped. A null passed counts as failed.
    """
    r = results.select("repo", "path", "passed")
    agg = r.rollup("repo", "path").agg(*_totals(), F.grouping_id().alias("g"))
    agg = agg.filter(F.col("g") < 3)
    return agg.select(
        F.when(F.col("g") == 0, F.lit("file")).otherwise(F.lit("repo")).alias("level"),
        "repo", F.when(F.col("g") == 0, F.col("path")).alias("path"),
        "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
        pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"))


def latest_test_status(outcomes: DataFrame) -> DataFrame:
    """Every case's most recent result across runs, and how many runs reported it."""
    cols = ["run_id", "passed", "error", "time_ms", "finished_at"]
    agg = outcomes.groupBy("repo", "path", "case_name").agg(
        _latest(cols).alias("w"), F.count_distinct("run_id").alias("n_runs"))
    return agg.select("repo", "path", "case_name", *[F.col(f"w.{c}").alias(c) for c in cols], "n_runs")


def flaky_tests(results: DataFrame) -> DataFrame:
    """Cases with at least one pass and one fail; null results count as neither."""
    decided = results.filter(F.col("passed").isNotNull())
    agg = decided.groupBy("repo", "path", "case_name").agg(
        F.count_if(F.col("passed")).alias("passes"), F.count_if(~F.col("passed")).alias("fails"),
        F.count_distinct("run_id").alias("runs"))
    agg = agg.filter((F.col("passes") > 0) & (F.col("fails") > 0))
    return agg.withColumn("flip_rate", F.col("fails") / (F.col("passes") + F.col("fails")))


def error_class(error: Column) -> Column:
    """Error text up to its first ':' (the whole text if none), trimmed."""
    return strip_ws(F.substring_index(error, ":", 1))


def error_classes_topk(results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent failure classes per repository (ties by class, byte order).

    Counting first shrinks each repository to one row per class; the ranking
    window then sorts only those counts.
    """
    failed = results.filter(F.col("error").isNotNull() & (strip_ws(F.col("error")) != ""))
    counts = failed.groupBy("repo", error_class(F.col("error")).alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("repo").orderBy(F.col("failures").desc(), F.col("error_class").cast("binary"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def test_time_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90 and p99 of test time per repository.

    ``percentile_approx`` keeps a bounded sketch per repository, so a repository
    holding a third of all results needs no more memory than a small one.
    """
    timed = results.filter(F.col("time_ms").isNotNull())
    q = F.percentile_approx("time_ms", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("repo").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("repo", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def test_pass_rate_weekly(results: DataFrame) -> DataFrame:
    """Total, passed, runs and pass rate per repository and ISO week of finished_at (UTC)."""
    agg = results.groupBy("repo", iso_week_start(F.col("finished_at")).alias("week")).agg(
        *_totals(), F.count_distinct("run_id").alias("runs"))
    return agg.select("repo", "week", "total", "passed", "runs",
                      pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"))


def run_results(results: DataFrame) -> DataFrame:
    """Per run: its repository (the smallest if several), totals and the ordered results.

    The results array holds one run's cases, which a single test run produces,
    so it is bounded by the size of one run rather than by the table.
    """
    item = F.struct(F.col("path"), F.col("case_no"), F.col("case_name").alias("name"),
                    F.col("passed"), F.col("error"), F.col("output"), F.col("time_ms"))
    agg = results.groupBy("run_id").agg(
        F.min("repo").alias("repo"), *_totals(),
        F.array_sort(F.collect_list(item)).alias("results"))
    return agg.select("run_id", "repo", "total", "passed",
                      (F.col("total") - F.col("passed")).alias("failed"),
                      pass_rate(F.col("passed"), F.col("total")).alias("pass_rate"), "results")


def flaky_test_trend(results: DataFrame) -> DataFrame:
    """Per repository and ISO week: decided cases, flaky cases and the flaky share.

    A case (path, case name) is flaky in a week when it both passed and failed
    among that week's results; results without a decision are ignored. Cases
    are reduced to one row per week first, so no repository is grouped whole.
    """
    decided = results.filter(F.col("passed").isNotNull())
    per_case = decided.groupBy("repo", iso_week_start(F.col("finished_at")).alias("week"), "path", "case_name").agg(
        F.bool_or("passed").alias("any_pass"), F.bool_or(~F.col("passed")).alias("any_fail"))
    agg = per_case.groupBy("repo", "week").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("any_pass") & F.col("any_fail")).alias("flaky_cases"))
    return agg.withColumn("flaky_share", F.col("flaky_cases").cast("double") / F.col("cases").cast("double"))


def compared_cases(outcomes: DataFrame, results: DataFrame) -> DataFrame:
    """Every case of every run with the nearest earlier run that has it.

    ``repo, run_id, path, case_name, passed, before_run, before_passed``; the last two are null where no earlier run has
    the case. A case passes if all its results in the run do. Runs of a repository are in the order of their first
    report, so late or repeated reports of a case don't move its run.
    """
    runs = outcomes.groupBy("repo", "run_id").agg(F.min("finished_at").alias("began"))
    cases = (results.groupBy("repo", "run_id", "path", "case_name").agg(F.bool_and(F.coalesce("passed", F.lit(False))).alias("passed"))
             .join(runs, ["repo", "run_id"]))
    earlier = F.lag(F.struct("run_id", "passed")).over(Window.partitionBy("repo", "path", "case_name").orderBy("began", "run_id"))
    return (cases.withColumn("before", earlier)
            .select("repo", "run_id", "path", "case_name", "passed", F.col("before.run_id").alias("before_run"), F.col("before.passed").alias("before_passed")))


def broken_cases(compared: DataFrame) -> DataFrame:
    """Cases that passed when they last ran and don't now: ``repo, run_id, path, case_name, last_passed_run``."""
    return compared.where("before_passed and not passed").select("repo", "run_id", "path", "case_name", F.col("before_run").alias("last_passed_run"))


def run_regressions(compared: DataFrame) -> DataFrame:
    """Per run: its cases, those that fail, those never run before, and those broken or fixed since they last ran."""
    return compared.groupBy("repo", "run_id").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(~F.col("passed")).alias("failed"), F.count_if(F.col("before_run").isNull()).alias("new_cases"),
        F.count_if(F.col("before_passed") & ~F.col("passed")).alias("broken"), F.count_if(~F.col("before_passed") & F.col("passed")).alias("fixed"))
