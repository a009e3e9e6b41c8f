"""DuckDB SQL equivalents of the export results."""

from hireloom.functions.values import NULL_MARKERS
from hireloom.plans.common_sql import (
    DATED_HIRES_OF_KNOWN_DEPARTMENTS,
    STORED_ROWS,
    HIRES_WITH_TIME,
)

JSON_RECORDS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, id, to_json(t)::VARCHAR AS json_record FROM {name} t"
    for name in ("departments", "jobs", "hired_employees")
)

RESTORED_ROWS = f"""
    SELECT * REPLACE (
        CASE WHEN name NOT IN {NULL_MARKERS} THEN name END AS name,
        CASE WHEN datetime NOT IN {NULL_MARKERS} THEN datetime END AS datetime)
    FROM {STORED_ROWS}"""

HIRE_FACTS = f"""
    SELECT h.id, h.name, hire_time, hire_year, hire_quarter, department_id, d.name AS department, job_id, j.title AS job
    FROM {HIRES_WITH_TIME} h JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id
    WHERE hire_time IS NOT NULL"""

SENIORITY_ROSTER = f"""
    SELECT id, department_id, hire_time,
        row_number() OVER (ORDER BY hire_time, id) AS company_position,
        row_number() OVER (PARTITION BY department_id ORDER BY hire_time, id) AS department_position
    FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS}"""
