"""DuckDB reference queries for the hiring breakdowns by department and job."""

from hireloom.plans.common_sql import KNOWN_DEPARTMENT, KNOWN_JOB, QUARTER_COUNT_COLUMNS
from hireloom.plans.exports_sql import HIRE_FACTS

HIRING_ROLLUP = f"""
    SELECT CASE grouping(hire_year, department, job)
            WHEN 0 THEN 'job' WHEN 1 THEN 'department' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
        hire_year, department, job, {QUARTER_COUNT_COLUMNS}, count(*) AS total_hired
    FROM ({HIRE_FACTS}) GROUP BY ROLLUP (hire_year, department, job)"""

JOBS_ABOVE_DEPARTMENT_MEAN = f"""
    SELECT department_id, job_id, department AS department_name, job AS job_title, count(*) AS total_hired,
        avg(count(*)) OVER (PARTITION BY department_id) AS mean_hired
    FROM ({HIRE_FACTS}) WHERE hire_year = 2021 GROUP BY 1, 2, 3, 4 QUALIFY total_hired > mean_hired"""

TOP_JOBS_PER_DEPARTMENT = f"""
    SELECT hire_year, department_id,
        (row_number() OVER (PARTITION BY hire_year, department_id ORDER BY count(*) DESC, job_id))::INT AS job_rank,
        job_id, job AS job_title, count(*) AS hires,
        count(*) / sum(count(*)) OVER (PARTITION BY hire_year, department_id) AS hire_share
    FROM ({HIRE_FACTS}) GROUP BY hire_year, department_id, job_id, job QUALIFY job_rank <= 3"""

SIMILAR_DEPARTMENTS = f"""
    WITH counts AS (
        SELECT department_id, job_id, count(*) AS hires,
            sqrt(sum(count(*) * count(*)) OVER (PARTITION BY department_id)) AS norm
        FROM hired_employees WHERE {KNOWN_DEPARTMENT} AND {KNOWN_JOB} GROUP BY 1, 2)
    SELECT a.department_id AS department_a, b.department_id AS department_b, count(*) AS shared_jobs,
        sum(a.hires * b.hires) / any_value(a.norm * b.norm) AS similarity
    FROM counts a JOIN counts b USING (job_id) WHERE a.department_id < b.department_id GROUP BY ALL"""
