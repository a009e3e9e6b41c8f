"""DuckDB SQL equivalents of the data quality checks on the stored tables."""

from hireloom.plans.common_sql import (
    ISO_DATETIME_PATTERN,
    KNOWN_DEPARTMENT,
    KNOWN_JOB,
    HIRES_WITH_TIME,
    normalize_text_sql,
)

_LOOKUP_REFERENCE_CTES = f"""
    lookups AS (
        SELECT 'departments' AS table_name, id, name AS label FROM departments
        UNION ALL SELECT 'jobs', id, title FROM jobs),
    links AS (
        SELECT 'departments' AS table_name, 'department_id' AS column_name, department_id AS id,
            h.id AS hire_id, hire_time, hire_year
        FROM {HIRES_WITH_TIME} h
        UNION ALL SELECT 'jobs', 'job_id', job_id, id, hire_time, hire_year FROM {HIRES_WITH_TIME})"""

UNPARSEABLE_HIRE_DATES = f"""
    SELECT id, datetime,
        if(regexp_full_match(trim(datetime, ' '), '{ISO_DATETIME_PATTERN}'), 'impossible_value', 'wrong_layout') AS problem
    FROM {HIRES_WITH_TIME} WHERE datetime IS NOT NULL AND hire_time IS NULL"""

ORPHAN_REFERENCES = f"""
    WITH {_LOOKUP_REFERENCE_CTES}
    SELECT column_name, id AS missing_id, count(*) AS hires, count(*) FILTER (hire_year = 2021) AS hires_in_year,
        min(hire_id) AS first_hire_id
    FROM links ANTI JOIN lookups USING (table_name, id) WHERE id IS NOT NULL GROUP BY ALL"""

REPORT_RECONCILIATION = f"""
    SELECT hire_year, count(*) AS hires,
        count(*) FILTER (fate = 1) AS no_date, count(*) FILTER (fate = 2) AS unreadable_date,
        count(*) FILTER (fate = 3) AS no_department, count(*) FILTER (fate = 4) AS unknown_department,
        count(*) FILTER (fate = 5) AS no_job, count(*) FILTER (fate = 6) AS unknown_job,
        count(*) FILTER (fate IS NULL) AS in_both_reports
    FROM (
        SELECT hire_year, list_position([
            datetime IS NULL, hire_time IS NULL,
            department_id IS NULL, NOT {KNOWN_DEPARTMENT}, job_id IS NULL, NOT {KNOWN_JOB}], true) AS fate
        FROM {HIRES_WITH_TIME})
    GROUP BY ALL"""

MISSING_ID_RANGES = """
    SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, (next_id::HUGEINT - id - 1)::BIGINT AS missing_count
    FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM hired_employees) WHERE next_id::HUGEINT - id > 1"""

TIMEZONE_SENSITIVE_HIRES = rf"""
    SELECT id, hire_time,
        hire_time - to_minutes((zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[5:6]::INT)) AS utc_time,
        year(utc_time) <> year(hire_time) AS year_changes
    FROM (SELECT *, nullif(regexp_extract(datetime, '([+-]\d\d:\d\d) *$', 1), '') AS zone FROM {HIRES_WITH_TIME})
    WHERE date_trunc('quarter', utc_time) <> date_trunc('quarter', hire_time)"""

LOOKUP_LABEL_VARIANTS = f"""
    WITH {_LOOKUP_REFERENCE_CTES},
    counted AS (
        SELECT table_name, id, label, {normalize_text_sql("label")} AS folded_label, count(hire_id) AS hires
        FROM lookups LEFT JOIN links USING (table_name, id) WHERE label IS NOT NULL GROUP BY ALL)
    SELECT *, first(id) OVER (PARTITION BY table_name, folded_label ORDER BY hires DESC, id) AS main_id
    FROM counted QUALIFY count(*) OVER (PARTITION BY table_name, folded_label) > 1"""

INACTIVE_DEPARTMENTS_AND_JOBS = f"""
    WITH {_LOOKUP_REFERENCE_CTES}
    SELECT table_name, id, label, max(hire_time) FILTER (hire_year < 2021) AS last_hire_before,
        min(hire_time) FILTER (hire_year > 2021) AS first_hire_after
    FROM lookups LEFT JOIN links USING (table_name, id) GROUP BY ALL HAVING count(*) FILTER (hire_year = 2021) = 0"""
