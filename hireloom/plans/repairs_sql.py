"""DuckDB SQL queries for the hires and corrections dropped during import."""

from hireloom.plans.common_sql import loaded_delivery_cte

LOST_HIRE_RECORDS = f"""{loaded_delivery_cte()}
    SELECT id, object_key, record_no, name, datetime, department_id, job_id
    FROM records ANTI JOIN loaded USING (table_name, id) WHERE table_name = 'hired_employees' AND fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_key, record_no) = 1"""

LOST_CORRECTIONS = f"""{loaded_delivery_cte()}
    SELECT id, l.object_key AS loaded_from, r.object_key, r.record_no, concat_ws(',',
        CASE WHEN r.name IS DISTINCT FROM l.name THEN 'name' END,
        CASE WHEN r.datetime IS DISTINCT FROM l.datetime THEN 'datetime' END,
        CASE WHEN r.department_id IS DISTINCT FROM l.department_id THEN 'department_id' END,
        CASE WHEN r.job_id IS DISTINCT FROM l.job_id THEN 'job_id' END) AS changed_columns
    FROM records r JOIN loaded l USING (table_name, id)
    WHERE table_name = 'hired_employees' AND r.fault IS NULL AND r.last_modified > l.last_modified
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY r.last_modified DESC, r.object_key DESC, r.record_no DESC) = 1
        AND changed_columns <> ''"""
