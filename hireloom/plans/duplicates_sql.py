"""DuckDB SQL for detecting exact and near-duplicate records."""

from hireloom.plans.common_sql import (
    HIRES_WITH_TIME,
    normalize_text_sql,
    reachability_cte,
)
from hireloom.plans.quality_sql import LOOKUP_LABEL_VARIANTS

_ENTRIES_CTE = f"""
    entries AS (
        SELECT id, {normalize_text_sql("name")} AS person, hire_day, department_id, job_id
        FROM {HIRES_WITH_TIME} WHERE person <> '' AND hire_day IS NOT NULL)"""

DUPLICATE_HIRES = f"""
    WITH {_ENTRIES_CTE}
    SELECT id, min(id) OVER doubles AS kept_id, count(*) OVER doubles AS group_size
    FROM entries WINDOW doubles AS (PARTITION BY person, hire_day, department_id, job_id) QUALIFY id <> kept_id"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter. The final check compares suffixes at the first mismatch.
NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_ENTRIES_CTE},
    pairs AS (
        SELECT x.id AS a, y.id AS b, x.person AS s, y.person AS t,
            list_min([i FOR i IN range(1, length(s) + 2) IF s[i] <> t[i]]) AS differ_at
        FROM entries x JOIN entries y USING (department_id, job_id)
        WHERE CASE WHEN abs(x.hire_day - y.hire_day) <= 7 AND abs(length(x.person) - length(y.person)) <= 1
            AND x.id <> y.id THEN levenshtein(x.person, y.person) <= 4 END),
    links AS MATERIALIZED (
        SELECT a, b FROM pairs
        WHERE s = t OR s[differ_at + 1:] IN (t[differ_at:], t[differ_at + 1:]) OR s[differ_at:] = t[differ_at + 1:]),
    {reachability_cte("links")}
    SELECT node AS id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY node"""

HIRES_OF_MERGED_VARIANTS = f"""
    WITH retired AS (SELECT table_name, id AS old_id, main_id FROM ({LOOKUP_LABEL_VARIANTS}) WHERE id <> main_id)
    SELECT id, 'department_id' AS column_name, old_id, main_id AS new_id
    FROM hired_employees JOIN retired ON table_name = 'departments' AND department_id = old_id
    UNION ALL
    SELECT id, 'job_id', old_id, main_id FROM hired_employees JOIN retired ON table_name = 'jobs' AND job_id = old_id"""
