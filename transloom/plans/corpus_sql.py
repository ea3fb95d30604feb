"""DuckDB SQL stating what the corpus jobs of ``corpus.py`` return.

Each constant is an independent statement of a job's result over the raw tables
(registered as views under their own names); the tests compare the Spark job
with it. They are written for DuckDB and are not used by the jobs.
"""

# Valid feed rows, identical rows once.
VALID_FEED = """
valid AS (
  SELECT DISTINCT repo, path, op, lower(trim(op)) AS op_n, content, commit_sha,
         committed_at, ingested_at
  FROM source_files
  WHERE lower(trim(op)) IN ('upsert', 'delete')
    AND NOT (lower(trim(op)) = 'upsert' AND content IS NULL)
)"""

_RANK = """committed_at DESC, ingested_at DESC, (op_n = 'delete') DESC,
           commit_sha DESC NULLS LAST, sha256(content) DESC"""

# The live file set.
CURRENT_FILES_CTE = f"""{VALID_FEED},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY repo, path) AS n_versions,
         row_number() OVER (PARTITION BY repo, path ORDER BY {_RANK}) AS rn
  FROM valid
),
cur AS (
  SELECT repo, path, content, commit_sha, committed_at, n_versions
  FROM ranked WHERE rn = 1 AND op_n = 'upsert'
)"""

CURRENT_FILES = f"WITH {CURRENT_FILES_CTE} SELECT * FROM cur"

INGEST_QUARANTINE = """
SELECT repo, path, op, commit_sha, committed_at, ingested_at,
       CASE WHEN op IS NULL OR lower(trim(op)) NOT IN ('upsert', 'delete') THEN 'bad_op'
            ELSE 'missing_content' END AS reason
FROM source_files
WHERE op IS NULL OR lower(trim(op)) NOT IN ('upsert', 'delete')
   OR (lower(trim(op)) = 'upsert' AND content IS NULL)
"""

# Files kept after pruning, and their language.
KEPT_CTE = f"""{CURRENT_FILES_CTE},
kept AS (
  SELECT * FROM cur
  WHERE NOT regexp_matches(path, '(^|/)(\\.git|__pycache__|node_modules|\\.venv|venv|dist|build|target|\\.idea|\\.vscode)/')
),
sfx AS (
  SELECT *, lower(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1)) AS suffix
  FROM kept
),
lang AS (
  SELECT *, CASE suffix
      WHEN '.py' THEN 'python' WHEN '.java' THEN 'java' WHEN '.go' THEN 'go'
      WHEN '.rs' THEN 'rust' WHEN '.js' THEN 'javascript' WHEN '.ts' THEN 'typescript'
      WHEN '.cpp' THEN 'cpp' WHEN '.c' THEN 'c' WHEN '.cs' THEN 'csharp'
      WHEN '.rb' THEN 'ruby' WHEN '.kt' THEN 'kotlin' WHEN '.swift' THEN 'swift' END AS language
  FROM sfx
),
src AS (SELECT * FROM lang WHERE language IS NOT NULL)"""

PRUNE_DIRECTORIES = f"WITH {KEPT_CTE} SELECT repo, path FROM kept"

DETECT_LANGUAGE = f"WITH {KEPT_CTE} SELECT repo, path, language FROM src"

DEPENDENCY_FILES = f"""WITH {KEPT_CTE}
SELECT repo, path, regexp_extract(path, '[^/]*$') AS manifest FROM kept
WHERE regexp_extract(path, '[^/]*$') IN
  ('requirements.txt', 'Cargo.toml', 'go.mod', 'pom.xml', 'package.json', 'build.gradle')"""

LANGUAGE_DISTRIBUTION = f"""WITH {KEPT_CTE}
SELECT repo, language, count(*) AS files, sum(octet_length(content)) AS bytes
FROM src GROUP BY repo, language"""

REPO_MANIFEST = f"""WITH {KEPT_CTE},
dist AS (SELECT repo, language, count(*) AS n, sum(octet_length(content)) AS b
         FROM src GROUP BY repo, language),
per AS (SELECT repo, arg_min(language, (-n, language)) AS primary_language,
               sum(n) AS total_files, sum(b) AS total_bytes,
               map_from_entries(list((language, n) ORDER BY language)) AS language_distribution
        FROM dist GROUP BY repo),
man AS (SELECT repo, list(DISTINCT regexp_extract(path, '[^/]*$') ORDER BY regexp_extract(path, '[^/]*$')) AS dependency_files
        FROM kept WHERE regexp_extract(path, '[^/]*$') IN
          ('requirements.txt', 'Cargo.toml', 'go.mod', 'pom.xml', 'package.json', 'build.gradle')
        GROUP BY repo),
repos AS (SELECT DISTINCT repo FROM cur)
SELECT r.repo, coalesce(primary_language, 'unknown') AS primary_language,
       coalesce(total_files, 0) AS total_files, coalesce(total_bytes, 0) AS total_bytes,
       coalesce(dependency_files, []) AS dependency_files,
       coalesce(language_distribution, MAP {{}}) AS language_distribution
FROM repos r LEFT JOIN per USING (repo) LEFT JOIN man USING (repo)"""

CAP_PER_REPO = f"""WITH {KEPT_CTE},
r AS (SELECT repo, path, language,
             row_number() OVER (PARTITION BY repo ORDER BY encode(path)) AS rank FROM src)
SELECT * FROM r WHERE rank <= 500"""

LARGEST_FILES_TOPK = f"""WITH {KEPT_CTE},
r AS (SELECT repo, path, language, octet_length(content) AS size_bytes,
             row_number() OVER (PARTITION BY repo ORDER BY octet_length(content) DESC, encode(path)) AS rank
      FROM src)
SELECT * FROM r WHERE rank <= 10"""

OUTPUT_PATHS = f"""WITH {KEPT_CTE}
SELECT repo, path, 'rust' AS target_lang,
       CASE WHEN regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1) = '' THEN path || '.rs'
            ELSE left(path, length(path) - length(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1))) || '.rs'
       END AS output_path
FROM src"""

DUPLICATE_FILES = f"""WITH {KEPT_CTE},
fp AS (SELECT repo, path, octet_length(content) AS size_bytes, sha256(content) AS sha256 FROM src)
SELECT sha256, min(size_bytes) AS size_bytes, count(*) AS copies, count(DISTINCT repo) AS repos,
       arg_min(repo, (encode(repo), encode(path))) AS first_repo,
       arg_min(path, (encode(repo), encode(path))) AS first_path
FROM fp GROUP BY sha256 HAVING count(*) >= 2"""

REPO_CHURN = f"""WITH {VALID_FEED},
o AS (SELECT *, lag(op_n) OVER (PARTITION BY repo, path ORDER BY
          committed_at, ingested_at, (op_n = 'delete'), commit_sha NULLS FIRST, sha256(content)) AS prev
      FROM valid),
k AS (SELECT repo, committed_at,
             CASE WHEN op_n = 'upsert' AND (prev IS NULL OR prev = 'delete') THEN 'add'
                  WHEN op_n = 'upsert' THEN 'modify'
                  WHEN prev = 'upsert' THEN 'delete' END AS kind
      FROM o)
SELECT repo, date_trunc('week', committed_at AT TIME ZONE 'UTC') AS week,
       count(*) FILTER (WHERE kind = 'add') AS adds,
       count(*) FILTER (WHERE kind = 'modify') AS modifies,
       count(*) FILTER (WHERE kind = 'delete') AS deletes
FROM k WHERE kind IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS = f"""WITH {VALID_FEED},
l AS (SELECT *, (epoch_us(ingested_at) - epoch_us(committed_at)) / 1e6 AS lag FROM valid)
SELECT repo, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 86400 AND EXISTS (
          SELECT 1 FROM valid o WHERE o.repo = l.repo AND o.path = l.path
            AND o.committed_at > l.committed_at AND o.ingested_at < l.ingested_at)) AS superseded_late
FROM l GROUP BY repo"""

# The live set as of 2026-04-01 00:00 UTC: only rows both made and delivered by then.
FILES_AS_OF = f"""WITH {CURRENT_FILES_CTE.replace(
    "NOT (lower(trim(op)) = 'upsert' AND content IS NULL)",
    "NOT (lower(trim(op)) = 'upsert' AND content IS NULL) AND committed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' "
    "AND ingested_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'")} SELECT * FROM cur"""

_LANG_CASE = """CASE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1))
      WHEN '.py' THEN 'python' WHEN '.java' THEN 'java' WHEN '.go' THEN 'go'
      WHEN '.rs' THEN 'rust' WHEN '.js' THEN 'javascript' WHEN '.ts' THEN 'typescript'
      WHEN '.cpp' THEN 'cpp' WHEN '.c' THEN 'c' WHEN '.cs' THEN 'csharp'
      WHEN '.rb' THEN 'ruby' WHEN '.kt' THEN 'kotlin' WHEN '.swift' THEN 'swift' END"""

# Live source files per language at each month end, month by month.
LANGUAGE_TREND = f"""WITH {VALID_FEED},
months AS (SELECT unnest(generate_series(
    date_trunc('month', (SELECT min(committed_at) FROM source_files)),
    date_trunc('month', (SELECT max(ingested_at) FROM source_files)), INTERVAL 1 MONTH)) AS m),
vis AS (SELECT months.m, v.* FROM months JOIN valid v
        ON v.committed_at < months.m + INTERVAL 1 MONTH AND v.ingested_at < months.m + INTERVAL 1 MONTH),
r AS (SELECT *, row_number() OVER (PARTITION BY m, repo, path ORDER BY {_RANK}) AS rn FROM vis),
cur AS (SELECT * FROM r WHERE rn = 1 AND op_n = 'upsert'
        AND NOT regexp_matches(path, '(^|/)(\\.git|__pycache__|node_modules|\\.venv|venv|dist|build|target|\\.idea|\\.vscode)/')),
lang AS (SELECT m, {_LANG_CASE} AS language, octet_length(content) AS size FROM cur)
SELECT m AS month, language, count(*) AS files, sum(size) AS bytes
FROM lang WHERE language IS NOT NULL GROUP BY ALL"""
