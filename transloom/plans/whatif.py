"""Jobs over the what-if action log: cleaning, effects, state, scores and rankings.

Each job takes a session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transloom.operators import whatif
from transloom.session import ensure_utc, new_run_dir
from transloom.sources.sinks import write_table
from transloom.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, base)


def clean_log(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return whatif.action_log_clean(t.action_log, t.action_catalogue)


def action_log_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned log, and the entries with unknown actions apart, and return the log."""
    out = out_dir or new_run_dir(spark, "action_log")
    clean = write_table(clean_log(spark, base), f"{out}/clean")
    write_table(clean.filter(~F.col("known")), f"{out}/unknown_actions")
    return clean


def action_deltas(spark: SparkSession, base: str) -> DataFrame:
    return whatif.action_deltas(clean_log(spark, base), _t(spark, base).action_effects)


def final_state(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    clean = clean_log(spark, base)
    deltas = whatif.action_deltas(clean, t.action_effects)
    return whatif.final_state(clean, deltas, t.world_variables, t.action_effects)


def state_trajectory(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    clean = clean_log(spark, base)
    deltas = whatif.action_deltas(clean, t.action_effects)
    return whatif.state_trajectory(clean, deltas, t.world_variables, t.action_effects)


def scorecard(spark: SparkSession, base: str) -> DataFrame:
    return whatif.scorecard(final_state(spark, base), _t(spark, base).metric_defs)


def mean_scores(spark: SparkSession, base: str) -> DataFrame:
    return whatif.mean_scores(scorecard(spark, base))


def drop_one_action(spark: SparkSession, base: str) -> DataFrame:
    """How every scenario would score without each of its actions."""
    t, run = _t(spark, base), new_run_dir(spark, "drop_one_action")
    clean = write_table(clean_log(spark, base), f"{run}/clean")  # read several times, cleaned once
    deltas = whatif.action_deltas(clean, t.action_effects)
    state = write_table(whatif.final_state(clean, deltas, t.world_variables, t.action_effects), f"{run}/state")
    return whatif.drop_one_action(clean, deltas, state, t.metric_defs)


def rank_scenarios(spark: SparkSession, base: str) -> DataFrame:
    return whatif.rank_scenarios(mean_scores(spark, base))


def scenario_spread(spark: SparkSession, base: str) -> DataFrame:
    return whatif.scenario_spread(scorecard(spark, base))


def match_keywords(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return whatif.match_keywords(t.questions, t.action_catalogue)


def question_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return whatif.question_recommendations(match_keywords(spark, base), clean_log(spark, base),
                                           mean_scores(spark, base))
