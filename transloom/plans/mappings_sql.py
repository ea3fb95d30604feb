"""DuckDB SQL stating what the jobs of ``mappings.py`` return (used by the tests)."""

EFFECTIVE_CTE = """
eff AS (
  SELECT kind, source_lang, target_lang, source_name, target_name, mapping_id, n_rows FROM (
    SELECT *, count(*) OVER (PARTITION BY kind, source_lang, target_lang, source_name) AS n_rows,
           row_number() OVER (PARTITION BY kind, source_lang, target_lang, source_name
                              ORDER BY updated_at DESC, mapping_id DESC) AS rn
    FROM lang_mappings) WHERE rn = 1
)"""

EFFECTIVE_MAPPINGS = f"WITH {EFFECTIVE_CTE} SELECT * FROM eff"

LOOKUP_CONFLICTS = """
SELECT kind, source_lang, target_lang, lower(trim(source_name)) AS norm_name,
       list_sort(list(DISTINCT source_name)) AS raw_names,
       list_sort(list(DISTINCT target_name) FILTER (WHERE target_name IS NOT NULL)) AS targets,
       count(*) AS n_rows
FROM lang_mappings GROUP BY ALL
HAVING count(DISTINCT target_name) > 1 OR count(DISTINCT source_name) > 1"""

MAPPING_COVERAGE = f"""WITH {EFFECTIVE_CTE},
pairs AS (SELECT source_lang, target_lang FROM eff UNION SELECT source_lang, target_lang FROM idiom_rules)
SELECT p.source_lang, p.target_lang,
  (SELECT count(*) FROM eff e WHERE e.source_lang = p.source_lang AND e.target_lang = p.target_lang AND kind = 'type') AS n_types,
  (SELECT count(*) FROM eff e WHERE e.source_lang = p.source_lang AND e.target_lang = p.target_lang AND kind = 'stdlib') AS n_stdlib,
  (SELECT count(*) FROM eff e WHERE e.source_lang = p.source_lang AND e.target_lang = p.target_lang AND kind = 'package') AS n_packages,
  (SELECT count(*) FROM idiom_rules i WHERE i.source_lang = p.source_lang AND i.target_lang = p.target_lang) AS n_idioms
FROM pairs p"""
