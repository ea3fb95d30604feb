"""World state and scores of numbers that no common decimal type holds. All actions are made up for the test."""

from __future__ import annotations

import pytest

from transloom.operators import whatif


@pytest.fixture(scope="module")
def world(spark):
    log = spark.createDataFrame([("s", 1, 1, "nudge"), ("s", 1, 2, "nudge"), ("s", 1, 2, "jump"), ("s", 2, 1, "wait")], "scenario string, run_id long, step long, action string")
    deltas = spark.createDataFrame([("s", 1, 1, "nudge", "tiny", 1e-13), ("s", 1, 2, "nudge", "tiny", 1e-13), ("s", 1, 2, "jump", "huge", 1e19),
                                    ("s", 1, 2, "jump", "tenth", 0.1), ("s", 1, 1, "nudge", "tenth", 0.2), ("s", 1, 1, "nudge", "vast", 1e200)],
                                   "scenario string, run_id long, step long, action string, variable string, delta double")
    start = spark.createDataFrame([("tiny", 0.0), ("huge", 1.0), ("tenth", 0.0), ("vast", 3.0)], "variable string, initial_value double")
    effects = spark.createDataFrame([("nudge", "tiny", 1e-13)], "action string, variable string, delta double")
    metrics = spark.createDataFrame([("third", "three", 0.0, 1 / 3, None, 3.0), ("low", "tenth", -5.0, 1.0, -1.0, 0.0)],
                                    "metric string, variable string, intercept double, slope double, lower_bound double, default_value double")
    return log, deltas, start, effects, metrics


def test_small_and_large_changes_count(world):
    log, deltas, start, effects, metrics = world
    state = whatif.final_state(log, deltas, start, effects)
    got = {(r.run_id, r.variable): r.value for r in state.collect()}
    assert got == {(1, "tiny"): 2e-13, (1, "huge"): 1e19, (1, "tenth"): 0.3, (1, "vast"): 1e200, (2, "tiny"): 0.0, (2, "huge"): 1.0, (2, "tenth"): 0.0, (2, "vast"): 3.0}
    steps = {(r.step, r.variable): (r.value_before, r.value_after) for r in whatif.state_trajectory(log, deltas, start, effects).where("run_id = 1").collect()}
    assert steps[1, "tiny"] == (0.0, 1e-13) and steps[2, "tiny"] == (1e-13, 2e-13) and steps[2, "huge"] == (1.0, 1e19) and steps[2, "tenth"] == (0.2, 0.3)
    scores = {(r.run_id, r.metric): r.score for r in whatif.scorecard(state, metrics).collect()}
    assert scores == {(1, "third"): 1.0, (2, "third"): 1.0, (1, "low"): -1.0, (2, "low"): -1.0, (1, "overall"): 0.0, (2, "overall"): 0.0}


def test_a_dropped_action_takes_its_changes_along(world):
    log, deltas, start, effects, metrics = world
    tenth = metrics.selectExpr("metric", "variable", "0.0D as intercept", "1.0D as slope", "0.05D as lower_bound", "0.0D as default_value").where("metric = 'low'")
    got = {r.action: tuple(r)[2:] for r in whatif.drop_one_action(log, deltas, whatif.final_state(log, deltas, start, effects), tenth).collect()}
    # Run 1 scores 0.3 and run 2, which does nothing, the lower bound of 0.05.
    assert got == {"nudge": (2, 1, 0.175, 0.075), "jump": (2, 1, 0.175, 0.125), "wait": (2, 1, 0.175, 0.175)}
