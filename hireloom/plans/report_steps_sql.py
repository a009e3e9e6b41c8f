"""DuckDB SQL equivalents of the intermediate steps of the standard reports."""

from hireloom.plans.common_sql import (
    QUARTER_COUNT_COLUMNS,
    HIRES_WITH_TIME,
    above_mean_sql,
    department_totals_sql,
)
from hireloom.plans.reports_sql import DICTIONARY_ORDER

RENAMED_HIRES = (
    "SELECT id AS hire_id, name AS employee, datetime AS hired_at FROM hired_employees"
)

HIRE_TIMES = f"SELECT id, datetime, hire_time FROM {HIRES_WITH_TIME}"

HIRE_YEARS = f"SELECT id, hire_year FROM {HIRES_WITH_TIME}"

HIRE_QUARTERS = f"SELECT id, hire_quarter FROM {HIRES_WITH_TIME}"

HIRE_QUARTER_FLAGS = (
    f"SELECT id, {QUARTER_COUNT_COLUMNS} FROM {HIRES_WITH_TIME} GROUP BY id"
)

HIRES_OF_YEAR = f"SELECT id, name, datetime, department_id, job_id FROM {HIRES_WITH_TIME} WHERE hire_year = 2021"

HIRES_WITH_DEPARTMENT = """
    SELECT h.id, department_id, d.name AS department
    FROM hired_employees h JOIN departments d ON d.id = department_id"""

HIRES_WITH_DEPARTMENT_AND_JOB = """
    SELECT h.id, d.name AS department, j.title AS job
    FROM hired_employees h JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id"""

QUARTER_COUNTS_BY_ID = f"""
    SELECT hire_year, department_id, job_id, {QUARTER_COUNT_COLUMNS}
    FROM {HIRES_WITH_TIME} WHERE hire_time IS NOT NULL GROUP BY ALL"""

DEPARTMENT_JOB_PAIRS = f"""
    SELECT *, row_number() OVER (ORDER BY {DICTIONARY_ORDER}) AS row_position
    FROM (SELECT department, job, count(*) AS hires FROM ({HIRES_WITH_DEPARTMENT_AND_JOB}) GROUP BY ALL)"""

HIRES_PER_DEPARTMENT = department_totals_sql("hired_employees")

MEAN_HIRES_PER_DEPARTMENT = (
    f"SELECT avg(total_hired) AS mean_hired FROM ({HIRES_PER_DEPARTMENT})"
)

DEPARTMENTS_WITH_MEAN = (
    f"SELECT *, avg(total_hired) OVER () AS mean_hired FROM ({HIRES_PER_DEPARTMENT})"
)

TOTALS_ABOVE_MEAN = f"SELECT * {above_mean_sql('hired_employees')}"

DEPARTMENTS_BY_HIRES = f"""
    SELECT *, row_number() OVER (ORDER BY total_hired DESC, department_id) AS row_position
    FROM ({HIRES_PER_DEPARTMENT})"""
