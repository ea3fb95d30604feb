"""What-if analytics over an action log: effects, running state, scores and rankings.

A logged action changes world variables by fixed per-action deltas scaled by its
intensity. From the cleaned log this module derives per-variable changes, the
final and running state of every run, metric scores and scenario rankings.

All lookups (effects, variables, metrics, catalogue) are small fixed tables. They
are broadcast only after their size is checked (``bounded``), so a lookup that
grows is joined by shuffle instead of being copied to every executor.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from transloom.functions.text import strip_ws
from transloom.operators.lookups import bounded, lookup_value
from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

RUN = ["scenario", "run_id"]
# Exact decimal types: doubles convert through their shortest decimal text, so 0.37
# counts as 0.37 and sums do not depend on order. Factors of a product use FACTOR, so the
# product keeps all its digits within Spark's 38. Numbers that a type can't hold exactly,
# such as 1/3 or 1e-20, are computed as the doubles that they are.
FACTOR = "decimal(20,8)"
EXACT = "decimal(38,16)"


def _exact(number: Column, kind: str) -> Column:
    """``number`` as a decimal, null where that would change its value."""
    decimal = number.try_cast(kind)
    return F.when(decimal.cast("double") == number, decimal)


def product(a: str | Column, b: str | Column) -> Column:
    """``a * b`` as a double, exact in decimals where both fit."""
    x, y = (F.col(v).cast("double") if isinstance(v, str) else v for v in (a, b))
    return F.coalesce((_exact(x, FACTOR) * _exact(y, FACTOR)).cast("double"), x * y)


def plus(x: Column, y: Column) -> Column:
    """``x + y`` as a double, exact in decimals where both fit."""
    return F.coalesce(F.try_add(_exact(x, EXACT), _exact(y, EXACT)).cast("double"), x + y)


def total(column: str, over: WindowSpec | None = None) -> Column:
    """Sum of a double column as a double, exact in decimals where all its values fit."""
    number = F.col(column).cast("double")
    decimal = _exact(number, EXACT)
    all_fit, exactly, plainly = F.bool_and(decimal.isNotNull() | number.isNull()), F.try_sum(decimal), F.sum(number)
    if over is not None:
        all_fit, exactly, plainly = all_fit.over(over), exactly.over(over), plainly.over(over)
    return F.coalesce(F.when(all_fit, exactly.cast("double")), plainly)


def ratio(x: Column, n: Column) -> Column:
    """``x`` divided by a count, as the double nearest to the decimal quotient where ``x`` fits."""
    return F.coalesce((_exact(x, EXACT) / n.cast("decimal(16,0)")).cast("double"), x / n)


def mean(column: str) -> Column:
    """Mean of a double column as a double."""
    return ratio(total(column), F.count(column))


CLEAN_COLUMNS = ["entry_id", "scenario", "run_id", "step", "action", "intensity", "logged_at", "known"]


def normalise_action(col: Column) -> Column:
    """Trimmed, lower-cased action name."""
    return F.lower(strip_ws(col))


def action_log_clean(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per entry: latest logged_at wins (ties to the smallest raw action).

    Actions are normalised, a null intensity becomes 1.0 and ``known`` tells
    whether the action is in the catalogue.
    """
    winner = F.min(F.struct((-F.unix_micros("logged_at")).alias("t"),
                            F.col("action").cast("binary").alias("a"),
                            "scenario", "run_id", "step", "action", "intensity", "logged_at"))
    one = log.groupBy("entry_id").agg(winner.alias("w")).select("entry_id", "w.*").drop("t", "a")
    one = (one.withColumn("action", normalise_action(F.col("action")))
           .withColumn("intensity", F.coalesce(F.col("intensity"), F.lit(1.0))))
    known = bounded(catalogue.select("action").distinct().withColumn("known", F.lit(True)), proof=[catalogue])
    return (one.join(known, "action", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
            .select(*CLEAN_COLUMNS))


def distinct_effects(effects: DataFrame) -> DataFrame:
    """Per (action, variable), the sum of its distinct deltas (identical rows once)."""
    return (effects.select("action", "variable", "delta").distinct().groupBy("action", "variable").agg(F.sum("delta").alias("unit_delta")))


def action_deltas(clean: DataFrame, effects: DataFrame) -> DataFrame:
    """One row per (entry, variable): effect delta times the entry's intensity."""
    eff = bounded(distinct_effects(effects), proof=[effects])
    return (clean.join(eff, "action", "inner")
            .select("entry_id", "scenario", "run_id", "step", "action", "variable",
                    product("unit_delta", "intensity").alias("delta")))


def variables(world: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every variable: those of the world table (with initial value) and any that changes (0)."""
    changed = deltas.select("variable").distinct()
    init = world.select("variable", F.col("initial_value"))
    return (init.join(changed, "variable", "full")
            .select("variable", F.coalesce("initial_value", F.lit(0.0)).alias("initial_value")))


def _dense(runs: DataFrame, variables_df: DataFrame, proof: list[DataFrame]) -> DataFrame:
    """Every run paired with every variable.

    The variable list is a bounded lookup (world table plus effect variables), so
    it is attached to each run as one scalar-subquery array and exploded: the output
    is exactly runs x variables and no other pairs are formed.
    """
    var_list = lookup_value(variables_df.agg(F.collect_list(F.struct("variable", "initial_value")).alias("vars")),
                            "vars", proof)
    return (runs.select(*runs.columns, F.explode(var_list).alias("v"))
            .select(*runs.columns, F.col("v.variable").alias("variable"),
                    F.col("v.initial_value").alias("initial_value")))


def final_state(clean: DataFrame, deltas: DataFrame, world: DataFrame, effects: DataFrame) -> DataFrame:
    """Initial value plus all of a run's deltas, for every run and variable.

    Deltas are summed per (run, variable) first, so the dense expansion joins
    one small row per pair rather than the log itself.
    """
    runs = clean.select(*RUN).distinct()
    sums = deltas.groupBy(*RUN, "variable").agg(total("delta").alias("total"))
    dense = _dense(runs, variables(world, deltas), proof=[world, effects])
    value = plus(F.col("initial_value"), F.coalesce("total", F.lit(0.0)))
    return dense.join(sums, [*RUN, "variable"], "left").select(*RUN, "variable", value.alias("value"))


def state_trajectory(clean: DataFrame, deltas: DataFrame, world: DataFrame,
                     effects: DataFrame) -> DataFrame:
    """Value of every variable before and after each step of every run (step 0 included).

    Per (run, variable) a running sum over steps, partitioned by run and
    variable, gives the value after each step; ``lag`` gives the value before.
    """
    steps = (clean.select(*RUN, "step").distinct()
             .unionByName(clean.select(*RUN).distinct().withColumn("step", F.lit(0).cast("long")))
             .distinct())
    per_step = deltas.groupBy(*RUN, "variable", "step").agg(total("delta").alias("d"))
    runs_vars = _dense(clean.select(*RUN).distinct(), variables(world, deltas), proof=[world, effects])
    dense = runs_vars.join(steps, RUN, "inner")
    d = dense.join(per_step, [*RUN, "variable", "step"], "left")
    w = Window.partitionBy(*RUN, "variable").orderBy("step")
    d = d.withColumn("d", F.coalesce("d", F.lit(0.0)))
    after = plus(F.col("initial_value"), total("d", w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("value_after", after)
    d = d.withColumn("value_before", F.coalesce(F.lag("value_after").over(w), F.col("value_after")))
    return d.select(*RUN, "step", "variable", "value_before", "value_after")


def scorecard(state: DataFrame, metrics: DataFrame) -> DataFrame:
    """Metric scores of every run, clamped below where a bound is set, plus their mean.

    Each run is paired with every metric (a bounded lookup); a run lacking the
    metric's variable uses the metric's default value.
    """
    runs = state.select(*RUN).distinct()
    m = metrics.select("metric", "variable", "intercept", "slope", "lower_bound", "default_value")
    m_list = lookup_value(m.agg(F.collect_list(F.struct(*m.columns)).alias("ms")), "ms", [metrics])
    pairs = runs.select(*RUN, F.explode(m_list).alias("m")).select(*RUN, "m.*")
    x = pairs.join(state, [*RUN, "variable"], "left")
    raw = plus(F.col("intercept"), product(F.col("slope"), F.coalesce("value", "default_value")))
    # greatest() skips a missing bound.
    scores = x.select(*RUN, "metric", F.greatest(raw, "lower_bound").alias("score"))
    overall = scores.groupBy(*RUN).agg(mean("score").alias("score")).withColumn("metric", F.lit("overall"))
    return scores.unionByName(overall)


def drop_one_action(clean: DataFrame, deltas: DataFrame, state: DataFrame, metrics: DataFrame) -> DataFrame:
    """Mean overall score of every scenario with and without each of its actions.

    An action's share in a run is taken off the run's final state, so the log is summed once however many actions there
    are. Only runs that use an action are scored again; the others keep their score, and all runs of the scenario count.
    """
    overall = scorecard(state, metrics).where("metric = 'overall'").select(*RUN, "score")
    means = overall.groupBy("scenario").agg(F.count(F.lit(1)).alias("runs"), total("score").alias("sum"))
    uses = clean.select(*RUN, "action").distinct()
    share = deltas.groupBy(*RUN, "action", "variable").agg(total("delta").alias("share"))
    without = (uses.join(state, RUN).join(share, [*RUN, "action", "variable"], "left")
               .select("scenario", F.struct("run_id", "action").alias("run_id"), "variable", plus(F.col("value"), -F.coalesce("share", F.lit(0.0))).alias("value")))
    again = (scorecard(without, metrics).where("metric = 'overall'").select("scenario", "run_id.run_id", "run_id.action", F.col("score").alias("less"))
             .join(overall, RUN).withColumn("change", plus(F.col("less"), -F.col("score"))))
    per_action = again.groupBy("scenario", "action").agg(F.count(F.lit(1)).alias("runs_using"), total("change").alias("change"))
    return per_action.join(means, "scenario").select("scenario", "action", "runs", "runs_using", ratio(F.col("sum"), F.col("runs")).alias("score"),
                                                     ratio(plus(F.col("sum"), F.col("change")), F.col("runs")).alias("score_without"))


def mean_scores(scores: DataFrame) -> DataFrame:
    """Mean score per scenario and metric over its runs, rounded to two places.

    The mean is rounded half away from zero on its shortest decimal text.
    """
    return scores.groupBy("scenario", "metric").agg(
        F.round(mean("score"), 2).alias("mean_score"), F.count(F.lit(1)).alias("runs"))


def rank_scenarios(means: DataFrame) -> DataFrame:
    """Scenarios ranked by rounded mean overall score (ties by name, byte order).

    Scenarios are sorted in ranges of score and name. A scenario's rank is its place in its range plus the sizes of the
    ranges before it, so no task holds all of them.
    """
    spark = means.sparkSession
    overall = means.filter(F.col("metric") == "overall").select("scenario", F.col("mean_score").alias("score"))
    order = [F.col("score").desc(), F.col("scenario").asc()]
    placed = overall.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = write_table(placed.select("scenario", "score", F.shiftright("place", 33).alias("range"), (F.col("place") % (1 << 33)).alias("place")),
                         f"{new_run_dir(spark, 'ranking')}/placed")
    # One row per range comes to the driver.
    sizes = sorted(tuple(r) for r in placed.groupBy("range").count().collect())
    before = dict(zip((r for r, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    starts = F.create_map(*[F.lit(v).cast("long") for pair in (before or {0: 0}).items() for v in pair])
    ranked = placed.withColumn("rank", (F.element_at(starts, F.col("range")) + F.col("place") + 1).cast("int"))
    return ranked.select("scenario", "score", "rank", (F.col("rank") == 1).alias("is_best"), (F.col("rank") == sum(n for _, n in sizes)).alias("is_worst"))


def scenario_spread(scores: DataFrame) -> DataFrame:
    """Runs, minimum, maximum and sample standard deviation of score per scenario and metric."""
    return scores.groupBy("scenario", "metric").agg(
        F.count(F.lit(1)).alias("runs"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("score")).alias("stddev"))


def keywords(catalogue: DataFrame) -> DataFrame:
    """Catalogue actions with their keywords (the name split on '_') and priority."""
    return catalogue.select("action", "priority", F.split(F.col("action"), "_").alias("keywords"))


def match_keywords(questions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Tag each question with the first catalogue action having a keyword in its text.

    The catalogue is a small bounded lookup. Its actions, ordered by priority
    then name, are attached to every question as one scalar-subquery array, and the
    first whose keyword occurs in the lower-cased text is picked with
    ``filter`` on that array: no question-action pairs are materialised.
    """
    kw = keywords(catalogue)
    ordered = kw.agg(F.array_sort(F.collect_list(
        F.struct("priority", F.col("action").cast("binary").alias("ab"), "action", "keywords"))).alias("acts"))
    acts = lookup_value(ordered, "acts", [catalogue])
    q = questions.select("question_id", F.lower(F.col("text")).alias("t")).withColumn("acts", acts)
    hit = F.filter("acts", lambda a: F.exists(a["keywords"], lambda k: F.contains(F.col("t"), k)))
    return q.select("question_id", F.when(F.col("t").isNotNull(), F.try_element_at(hit, F.lit(1))["action"]).alias("action"))


def question_recommendations(tags: DataFrame, clean: DataFrame, means: DataFrame) -> DataFrame:
    """For each tagged question, the best 'overall' scenario among those using its action."""
    uses = clean.select("scenario", "action").distinct()
    overall = means.filter(F.col("metric") == "overall").select("scenario", F.col("mean_score").alias("score"))
    best = (uses.join(overall, "scenario", "inner").groupBy("action")
            .agg(F.min(F.struct((-F.col("score")).alias("ns"), F.col("scenario").cast("binary").alias("sb"),
                                "scenario", "score")).alias("b"))
            .select("action", F.col("b.scenario").alias("scenario"), F.col("b.score").alias("score")))
    tagged = tags.filter(F.col("action").isNotNull())
    return tagged.join(best, "action", "left").select("question_id", "action", "scenario", "score")
