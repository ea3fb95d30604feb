"""DuckDB SQL stating what the jobs of ``quality.py`` return (used by the tests)."""

DEDUP_CTE = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT run_id, repo, path, case_no, result_id, case_name, passed, error, output, time_ms,
           finished_at,
           count(*) OVER (PARTITION BY run_id, repo, path, case_no) AS n_reports,
           row_number() OVER (PARTITION BY run_id, repo, path, case_no
                              ORDER BY finished_at DESC, result_id DESC) AS rn
    FROM test_outcomes) WHERE rn = 1
)"""

TEST_RESULTS_DEDUP = f"WITH {DEDUP_CTE} SELECT * FROM dedup"

TEST_SUMMARY = f"""WITH {DEDUP_CTE},
f AS (SELECT 'file' AS level, repo, path, count(*) AS total, count(*) FILTER (WHERE passed) AS passed
      FROM dedup GROUP BY repo, path),
r AS (SELECT 'repo' AS level, repo, NULL AS path, count(*) AS total, count(*) FILTER (WHERE passed) AS passed
      FROM dedup GROUP BY repo)
SELECT *, total - passed AS failed, 100.0 * passed / total AS pass_rate
FROM (SELECT * FROM f UNION ALL SELECT * FROM r)"""

LATEST_TEST_STATUS = """
SELECT repo, path, case_name, run_id, passed, error, time_ms, finished_at, n_runs FROM (
  SELECT *, count(DISTINCT run_id) OVER (PARTITION BY repo, path, case_name) AS n_runs,
         row_number() OVER (PARTITION BY repo, path, case_name ORDER BY finished_at DESC, result_id DESC) AS rn
  FROM test_outcomes) WHERE rn = 1"""

FLAKY_TESTS = f"""WITH {DEDUP_CTE}
SELECT repo, path, case_name, count(*) FILTER (WHERE passed) AS passes,
       count(*) FILTER (WHERE NOT passed) AS fails, count(DISTINCT run_id) AS runs,
       (count(*) FILTER (WHERE NOT passed))::DOUBLE / count(*) AS flip_rate
FROM dedup WHERE passed IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE passed) > 0 AND count(*) FILTER (WHERE NOT passed) > 0"""

ERROR_CLASSES_TOPK = f"""WITH {DEDUP_CTE},
c AS (SELECT repo, trim(split_part(error, ':', 1), ' \t\n\r') AS error_class, count(*) AS failures
      FROM dedup WHERE error IS NOT NULL AND trim(error, ' \t\n\r') <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY failures DESC, encode(error_class)) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5"""

TEST_PASS_RATE_WEEKLY = f"""WITH {DEDUP_CTE}
SELECT repo, date_trunc('week', finished_at AT TIME ZONE 'UTC') AS week, count(*) AS total,
       count(*) FILTER (WHERE passed) AS passed, count(DISTINCT run_id) AS runs,
       100.0 * count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM dedup GROUP BY ALL"""

WRITE_RESULTS_JSON = f"""WITH {DEDUP_CTE}
SELECT run_id, min(repo) AS repo, count(*) AS total, count(*) FILTER (WHERE passed) AS passed,
       count(*) - count(*) FILTER (WHERE passed) AS failed,
       100.0 * count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM dedup GROUP BY run_id"""

BENCHMARK_SPEEDUP = """
WITH t AS (SELECT repo, function_name, lower(trim(side)) AS side, time_ms,
                  row_number() OVER (PARTITION BY repo, function_name, lower(trim(side))
                                     ORDER BY iteration, timing_id) AS pos
           FROM bench_timings
           WHERE lower(trim(side)) IN ('source', 'target') AND time_ms IS NOT NULL),
a AS (SELECT repo, function_name,
             coalesce(avg(time_ms) FILTER (WHERE side = 'source'), 0.0) AS source_ms,
             coalesce(avg(time_ms) FILTER (WHERE side = 'target'), 0.0) AS target_ms
      FROM t WHERE pos <= 10 GROUP BY ALL)
SELECT *, CASE WHEN target_ms = 0 THEN 'inf'::DOUBLE ELSE source_ms / target_ms END AS speedup,
       CASE WHEN target_ms = 0 OR source_ms / target_ms > 1 THEN 'faster' ELSE 'slower' END AS verdict
FROM a"""

REPO_SPEEDUP_SUMMARY = f"""WITH s AS ({BENCHMARK_SPEEDUP})
SELECT repo, count(*) AS functions, count(*) FILTER (WHERE verdict = 'faster') AS faster,
       count(*) FILTER (WHERE verdict = 'slower') AS slower,
       count(*) FILTER (WHERE speedup = 'inf'::DOUBLE) AS infinite,
       exp(avg(ln(speedup)) FILTER (WHERE speedup > 0 AND speedup < 'inf'::DOUBLE)) AS geo_mean_speedup
FROM s GROUP BY repo"""

FLAKY_TEST_TREND = f"""WITH {DEDUP_CTE},
c AS (SELECT repo, date_trunc('week', finished_at AT TIME ZONE 'UTC') AS week, path, case_name,
             bool_or(passed) AS any_pass, bool_or(NOT passed) AS any_fail
      FROM dedup WHERE passed IS NOT NULL GROUP BY ALL)
SELECT repo, week, count(*) AS cases, count(*) FILTER (WHERE any_pass AND any_fail) AS flaky_cases,
       (count(*) FILTER (WHERE any_pass AND any_fail))::DOUBLE / count(*) AS flaky_share
FROM c GROUP BY ALL"""

RUN_REGRESSIONS = """
WITH latest AS (
  SELECT * FROM test_outcomes QUALIFY row_number() OVER (PARTITION BY run_id, repo, path, case_no ORDER BY finished_at DESC, result_id DESC) = 1
),
cases AS (SELECT repo, run_id, path, case_name, bool_and(coalesce(passed, false)) AS ok FROM latest GROUP BY ALL),
runs AS (SELECT repo, run_id, row_number() OVER (PARTITION BY repo ORDER BY min(finished_at), run_id) AS pos FROM test_outcomes GROUP BY repo, run_id),
placed AS (SELECT c.*, r.pos FROM cases c JOIN runs r USING (repo, run_id)),
compared AS (
  SELECT now.repo, now.run_id, now.ok, max_by(e.ok, e.pos) AS was
  FROM placed now LEFT JOIN placed e ON e.repo = now.repo AND e.path = now.path AND e.case_name = now.case_name AND e.pos < now.pos
  GROUP BY now.repo, now.run_id, now.path, now.case_name, now.ok
)
SELECT repo, run_id, count(*) AS cases, count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE was IS NULL) AS new_cases,
       count(*) FILTER (WHERE was AND NOT ok) AS broken, count(*) FILTER (WHERE NOT was AND ok) AS fixed
FROM compared GROUP BY ALL"""
