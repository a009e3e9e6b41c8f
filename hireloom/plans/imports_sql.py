"""DuckDB SQL equivalents of the import results."""

from hireloom.plans.common_sql import (
    PARSED_DELIVERY,
    above_mean_sql,
    loaded_delivery_cte,
    quarter_report_sql,
)

_HIRES = "(SELECT datetime, department_id, job_id FROM loaded WHERE table_name = 'hired_employees')"
_DEPARTMENTS = "(SELECT id, name FROM loaded WHERE table_name = 'departments')"
_JOBS = "(SELECT id, name AS title FROM loaded WHERE table_name = 'jobs')"
_RUN_NO_EXPR = "if(last_modified < TIMESTAMP '2022-01-01', 1, 2)"

LOAD_REPORT = f"""{loaded_delivery_cte()},
    counted AS (
        SELECT o.object_key, o.table_name, file_fault, first_bad,
            (SELECT count(*) FROM records r WHERE r.object_key = o.object_key) AS rows_read,
            (SELECT count(*) FROM loaded l WHERE l.object_key = o.object_key) AS rows_loaded,
            (SELECT count(DISTINCT batch_no) FROM loaded l WHERE l.object_key = o.object_key) AS batches_loaded
        FROM objects o LEFT JOIN files USING (object_key) LEFT JOIN stops USING (object_key) WHERE stem IS NOT NULL)
    SELECT object_key, table_name,
        CASE
            WHEN table_name IS NULL THEN 'unknown_table'
            WHEN file_fault IS NOT NULL THEN 'unreadable'
            WHEN first_bad IS NULL THEN 'loaded'
            WHEN rows_loaded > 0 THEN 'partial'
            ELSE 'rejected'
        END AS status,
        rows_read, rows_loaded, batches_loaded,
        if(table_name IS NULL, 'unknown_table',
            coalesce(file_fault, 'record ' || first_bad.record_no || ': ' || first_bad.problem)) AS error
    FROM counted"""

LOADED_ROWS = f"{loaded_delivery_cte()} SELECT table_name, id, name, datetime, department_id, job_id FROM loaded"

BATCH_LOG = f"""{loaded_delivery_cte()}
    SELECT object_key, batch_no, table_name, count(*) AS rows_inserted, min(id) AS min_id, max(id) AS max_id
    FROM loaded GROUP BY ALL"""

LOADED_QUARTER_REPORT = (
    f"{loaded_delivery_cte()} {quarter_report_sql(_HIRES, _DEPARTMENTS, _JOBS)}"
)

LOADED_DEPARTMENTS_ABOVE_MEAN = (
    f"{loaded_delivery_cte()} {above_mean_sql(_HIRES, _DEPARTMENTS)}"
)

RECORD_VERDICTS = f"""
    WITH {PARSED_DELIVERY},
    by_id AS (
        SELECT *, coalesce(fault, CASE
            WHEN row_number() OVER (PARTITION BY table_name, fault, id ORDER BY object_key, record_no) > 1
            THEN 'repeated_id' END) AS refusal
        FROM records)
    SELECT object_key, record_no, table_name, id, coalesce(refusal, CASE
        WHEN table_name <> 'hired_employees' AND name IS NOT NULL
            AND row_number() OVER (PARTITION BY table_name, refusal, name ORDER BY object_key, record_no) > 1
        THEN 'repeated_label' ELSE 'loaded' END) AS verdict
    FROM by_id"""

FILES_BY_RUN = f"""{loaded_delivery_cte(f"{_RUN_NO_EXPR}, object_key")}
    SELECT object_key, {_RUN_NO_EXPR} AS run_no, table_name,
        (SELECT count(*) FROM loaded l WHERE l.object_key = f.object_key) AS rows_loaded
    FROM files f"""
