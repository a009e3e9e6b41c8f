"""DuckDB reference queries for the batch jobs on the hire feed."""

from hireloom.plans.common_sql import (
    MERGED_HIRES,
    DISTINCT_MESSAGES,
    quarter_report_sql,
    hire_time_sql,
)

MERGE_OUTCOMES = f"""
    SELECT m.* EXCLUDE (message_id), CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN (s.name, s.datetime, s.department_id, s.job_id)
            IS DISTINCT FROM (m.name, m.datetime, m.department_id, m.job_id) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
    FROM {MERGED_HIRES} m LEFT JOIN hired_employees s ON s.id = m.id"""

HIRE_VERSIONS = f"""
    WITH entries AS (
        SELECT *, struct_pack(name, datetime, department_id, job_id) AS content
        FROM (FROM {DISTINCT_MESSAGES} WHERE id IS NOT NULL UNION ALL BY NAME FROM hired_employees)),
    starts AS (
        FROM entries
        QUALIFY content
            IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, message_id))
    SELECT id, row_number() OVER in_order AS version_no, name, datetime, department_id, job_id,
        received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
    FROM starts WINDOW in_order AS (PARTITION BY id ORDER BY received_at NULLS FIRST, message_id)"""

_HIRES_BEFORE_AND_AFTER = f"""(
    SELECT *, false AS corrected FROM hired_employees
    UNION ALL BY NAME SELECT *, true AS corrected FROM {MERGED_HIRES})"""

QUARTER_REPORT_DIFF = f"""
    SELECT d.name AS department, j.title AS job, hire_quarter,
        count(*) FILTER (NOT corrected) AS hires_before, count(*) FILTER (corrected) AS hires_after
    FROM {hire_time_sql(_HIRES_BEFORE_AND_AFTER)} JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id
    WHERE hire_year = 2021 GROUP BY ALL HAVING hires_before <> hires_after"""

_HIRES_AT_YEAR_END = """(
    FROM (FROM hired_employees UNION ALL BY NAME FROM hire_feed WHERE received_at < TIMESTAMP '2022-01-01')
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, message_id DESC) = 1)"""

QUARTER_REPORT_AT_YEAR_END = quarter_report_sql(_HIRES_AT_YEAR_END)

FEED_DATES = rf"""
    WITH formed AS (
        SELECT message_id, hire_time, trim(datetime, ' ') AS text, CASE
            WHEN text IS NULL THEN 'missing'
            WHEN hire_time IS NOT NULL THEN 'iso'
            WHEN regexp_matches(text, '^0000|[/ ]0000$') THEN 'unreadable'
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}}') THEN 'month_first'
            WHEN regexp_full_match(text, '\d{{8}}') THEN 'compact'
            WHEN regexp_full_match(text, '[A-Za-z]{{3}} \d\d?, \d{{4}}') THEN 'month_name'
            WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d[T ]24:00:00') THEN 'end_of_day'
            WHEN lower(text) = 'epoch' THEN 'epoch'
        END AS form
        FROM {hire_time_sql(DISTINCT_MESSAGES)}),
    parsed AS (
        SELECT *, CASE form
            WHEN 'iso' THEN hire_time
            WHEN 'month_first' THEN try_strptime(text, '%m/%d/%Y')
            WHEN 'compact' THEN try_strptime(text, '%Y%m%d')
            WHEN 'month_name' THEN try_strptime(text, '%b %d, %Y')
            WHEN 'end_of_day' THEN try_strptime(text[:10], '%Y-%m-%d') + INTERVAL 1 DAY
            WHEN 'epoch' THEN TIMESTAMP '1970-01-01'
        END AS parsed_time
        FROM formed)
    SELECT message_id, if(text IS NOT NULL AND parsed_time IS NULL, 'unreadable', form) AS date_form, parsed_time
    FROM parsed"""
