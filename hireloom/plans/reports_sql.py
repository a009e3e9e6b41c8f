"""DuckDB SQL equivalents of the standard reports."""

from hireloom.plans.common_sql import above_mean_sql, quarter_report_sql

DICTIONARY_ORDER = "department COLLATE en_US NULLS LAST, encode(department), job COLLATE en_US NULLS LAST, encode(job)"

HIRES_BY_QUARTER = f"""
    SELECT *, row_number() OVER (ORDER BY {DICTIONARY_ORDER}) AS row_position
    FROM ({quarter_report_sql("hired_employees")})"""

DEPARTMENTS_ABOVE_MEAN = f"""
    SELECT *, row_number() OVER (ORDER BY total_hired DESC, department_id) AS row_position
    FROM ({above_mean_sql("hired_employees")})"""
