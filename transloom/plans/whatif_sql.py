"""DuckDB SQL stating what the jobs of ``whatif.py`` return (used by the tests)."""

CLEAN_CTE = """
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY logged_at DESC, encode(action)) AS rn
    FROM action_log) WHERE rn = 1
),
clean AS (
  SELECT o.entry_id, o.scenario, o.run_id, o.step, lower(trim(o.action)) AS action,
         coalesce(o.intensity, 1.0) AS intensity, o.logged_at,
         lower(trim(o.action)) IN (SELECT action FROM action_catalogue) AS known
  FROM one o
),
eff AS (SELECT action, variable, sum(delta) AS unit_delta
        FROM (SELECT DISTINCT action, variable, delta FROM action_effects) GROUP BY ALL),
deltas AS (
  SELECT c.entry_id, c.scenario, c.run_id, c.step, c.action, e.variable, e.unit_delta * c.intensity AS delta
  FROM clean c JOIN eff e USING (action)
),
vars AS (
  SELECT variable, coalesce(w.initial_value, 0.0) AS initial_value
  FROM (SELECT variable FROM world_variables UNION SELECT variable FROM deltas) v
  LEFT JOIN world_variables w USING (variable)
),
runs AS (SELECT DISTINCT scenario, run_id FROM clean),
final AS (
  SELECT r.scenario, r.run_id, v.variable,
         v.initial_value + coalesce((SELECT sum(d.delta) FROM deltas d WHERE d.scenario = r.scenario
                AND d.run_id = r.run_id AND d.variable = v.variable), 0.0) AS value
  FROM runs r CROSS JOIN vars v
),
raw_scores AS (
  SELECT r.scenario, r.run_id, m.metric,
         m.intercept + m.slope * coalesce(f.value, m.default_value) AS s, m.lower_bound
  FROM runs r CROSS JOIN metric_defs m
  LEFT JOIN final f ON f.scenario = r.scenario AND f.run_id = r.run_id AND f.variable = m.variable
),
scores AS (
  SELECT scenario, run_id, metric,
         CASE WHEN lower_bound IS NOT NULL AND s < lower_bound THEN lower_bound ELSE s END AS score
  FROM raw_scores
  UNION ALL
  SELECT scenario, run_id, 'overall',
         avg(CASE WHEN lower_bound IS NOT NULL AND s < lower_bound THEN lower_bound ELSE s END)
  FROM raw_scores GROUP BY ALL
)"""

ACTION_LOG_CLEAN = f"WITH {CLEAN_CTE} SELECT * FROM clean"
ACTION_DELTAS = f"WITH {CLEAN_CTE} SELECT * FROM deltas"
FINAL_STATE = f"WITH {CLEAN_CTE} SELECT * FROM final"
SCORECARD = f"WITH {CLEAN_CTE} SELECT * FROM scores"

STATE_TRAJECTORY = f"""WITH {CLEAN_CTE},
steps AS (SELECT DISTINCT scenario, run_id, step FROM clean UNION SELECT scenario, run_id, 0 FROM runs),
per AS (SELECT scenario, run_id, variable, step, sum(delta) AS d FROM deltas GROUP BY ALL),
dense AS (
  SELECT s.scenario, s.run_id, s.step, v.variable, v.initial_value, coalesce(p.d, 0.0) AS d
  FROM steps s CROSS JOIN vars v
  LEFT JOIN per p ON p.scenario = s.scenario AND p.run_id = s.run_id AND p.variable = v.variable AND p.step = s.step
),
a AS (SELECT *, initial_value + sum(d) OVER (PARTITION BY scenario, run_id, variable ORDER BY step
                                               ROWS UNBOUNDED PRECEDING) AS value_after FROM dense)
SELECT scenario, run_id, step, variable,
       coalesce(lag(value_after) OVER (PARTITION BY scenario, run_id, variable ORDER BY step), value_after) AS value_before,
       value_after
FROM a"""

MEAN_SCORES_RAW = f"""WITH {CLEAN_CTE}
SELECT scenario, metric, avg(score) AS mean_raw, count(*) AS runs FROM scores GROUP BY ALL"""

SCENARIO_SPREAD = f"""WITH {CLEAN_CTE}
SELECT scenario, metric, count(*) AS runs, min(score) AS min_score, max(score) AS max_score,
       CASE WHEN count(*) > 1 THEN stddev_samp(score) END AS stddev
FROM scores GROUP BY ALL"""

DROP_ONE_ACTION = f"""WITH {CLEAN_CTE},
taken AS (SELECT DISTINCT scenario, action FROM clean),
left_out AS (
  SELECT f.scenario, f.run_id, t.action, f.variable,
         f.value - coalesce((SELECT sum(d.delta) FROM deltas d WHERE d.scenario = f.scenario AND d.run_id = f.run_id
                             AND d.variable = f.variable AND d.action = t.action), 0.0) AS value
  FROM final f JOIN taken t USING (scenario)
),
again AS (
  SELECT t.scenario, r.run_id, t.action, avg(greatest(m.intercept + m.slope * coalesce(l.value, m.default_value), m.lower_bound)) AS score
  FROM taken t JOIN runs r USING (scenario) CROSS JOIN metric_defs m
  LEFT JOIN left_out l ON l.scenario = t.scenario AND l.run_id = r.run_id AND l.action = t.action AND l.variable = m.variable
  GROUP BY ALL
),
used AS (SELECT scenario, action, count(DISTINCT run_id) AS runs_using FROM clean GROUP BY ALL)
SELECT a.scenario, a.action, count(*) AS runs, any_value(u.runs_using) AS runs_using, avg(s.score) AS score, avg(a.score) AS score_without
FROM again a JOIN used u USING (scenario, action)
JOIN scores s ON s.scenario = a.scenario AND s.run_id = a.run_id AND s.metric = 'overall' GROUP BY ALL"""

MATCH_KEYWORDS = """
WITH kw AS (SELECT action, priority, unnest(string_split(action, '_')) AS k FROM action_catalogue),
hits AS (SELECT q.question_id, arg_min(kw.action, (kw.priority, encode(kw.action))) AS action
         FROM questions q JOIN kw ON contains(lower(q.text), kw.k) GROUP BY q.question_id)
SELECT q.question_id, h.action FROM questions q LEFT JOIN hits h USING (question_id)"""
