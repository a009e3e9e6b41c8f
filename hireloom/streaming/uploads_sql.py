"""DuckDB SQL for the expected imported hires once all files have been processed."""

from hireloom.plans.common_sql import PARSED_DELIVERY

IMPORTED_HIRES = f"""
    WITH {PARSED_DELIVERY}
    SELECT id, name, datetime, department_id, job_id, object_key
    FROM records LEFT JOIN bad_alone USING (object_key)
    WHERE table_name = 'hired_employees' AND (first_bad IS NULL OR batch_no < first_bad.batch_no)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified, object_key) = 1"""
