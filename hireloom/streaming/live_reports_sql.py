"""DuckDB SQL for the expected output of the live reports once all input has been processed."""

from hireloom.plans.common_sql import (
    DATED_HIRES_OF_KNOWN_DEPARTMENTS,
    MERGED_HIRES,
    QUARTER_COUNT_COLUMNS,
    above_mean_sql,
)
from hireloom.plans.exports_sql import HIRE_FACTS

QUARTER_REPORT_ALL_YEARS = f"SELECT hire_year, department, job, {QUARTER_COUNT_COLUMNS} FROM ({HIRE_FACTS}) GROUP BY ALL"

TRAILING_HIRES = f"""
    SELECT department_id, period_start, count(*) AS hires
    FROM (
        SELECT department_id, hire_day - unnest(range(28))::INT AS period_start
        FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS})
    WHERE isodow(period_start) = 1 GROUP BY ALL"""

CORRECTED_DEPARTMENTS_ABOVE_MEAN = f"SELECT * {above_mean_sql(MERGED_HIRES)}"
