"""DuckDB SQL reference queries for the delivery audits."""

from hireloom.plans.common_sql import (
    PARSED_DELIVERY,
    STORED_ROWS,
    loaded_delivery_cte,
    hire_time_sql,
)
from hireloom.plans.imports_sql import LOAD_REPORT

BUCKET_MANIFEST = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, stem, table_name,
        CASE WHEN table_name IS NOT NULL THEN 'load' WHEN stem IS NOT NULL THEN 'unknown_table' ELSE 'ignored' END
            AS handling,
        octet_length(content) AS size_bytes,
        if(handling = 'load', row_number() OVER (PARTITION BY table_name IS NULL ORDER BY object_key), NULL)
            AS load_position,
        if(handling = 'load' AND size_bytes > 0,
            nullif(min(object_key) OVER (PARTITION BY table_name, content), object_key), NULL) AS copy_of
    FROM objects"""

MISNAMED_FILES = f"""
    WITH {PARSED_DELIVERY},
    passed_over AS (
        SELECT object_key, regexp_replace(lower(split(split(object_key, '/')[-1], '.')[1]), '[^a-z]', '', 'g') AS word
        FROM objects WHERE table_name IS NULL)
    SELECT object_key, table_name, regexp_replace(object_key, '[^/]*$', table_name || '.csv') AS suggested_key
    FROM passed_over JOIN unnest(['departments', 'jobs', 'hired_employees']) names(table_name)
        ON levenshtein(word, replace(table_name, '_', '')) <= 1"""

RAW_RECORDS = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, record_no, batch_no, table_name,
        id_text, name AS name_text, datetime AS datetime_text, department_text, job_text
    FROM records"""

UNREADABLE_FILES = f"""
    WITH {PARSED_DELIVERY},
    wide AS (
        SELECT object_key, count(*) AS wide_records, min(record_no) AS first_wide_record
        FROM lines WHERE too_wide GROUP BY ALL)
    SELECT object_key, table_name, file_fault AS reason, wide_records, first_wide_record
    FROM files LEFT JOIN wide USING (object_key) WHERE file_fault IS NOT NULL"""

MALFORMED_FIELDS = rf"""
    WITH {PARSED_DELIVERY},
    integers AS (
        SELECT object_key, record_no, 'id' AS column_name, id_text AS raw_text, id AS value FROM records
        UNION ALL SELECT object_key, record_no, 'department_id', department_text, department_id FROM records
        UNION ALL SELECT object_key, record_no, 'job_id', job_text, job_id FROM records)
    SELECT object_key, record_no, column_name,
        CASE
            WHEN raw_text IS NULL THEN 'null_id'
            WHEN regexp_full_match(raw_text, ' *[+-]?\d+(\.0*)? *') THEN 'out_of_range'
            ELSE 'not_integer'
        END AS problem,
        raw_text
    FROM integers WHERE value IS NULL AND (raw_text IS NOT NULL OR column_name = 'id')"""

RAW_COLUMN_PROFILE = f"""
    WITH {PARSED_DELIVERY},
    declared(table_name, column_name, place) AS (VALUES
        ('departments', 'id', 1), ('departments', 'name', 2), ('jobs', 'id', 1), ('jobs', 'title', 2),
        ('hired_employees', 'id', 1), ('hired_employees', 'name', 2), ('hired_employees', 'datetime', 3),
        ('hired_employees', 'department_id', 4), ('hired_employees', 'job_id', 5))
    SELECT table_name, column_name, count(record_no) AS record_count,
        count(record_no) - count(cells[place]) AS null_count,
        count(cells[place]) FILTER ([id, 0, 0, department_id, job_id][place] IS NULL) AS malformed_count,
        count(DISTINCT cells[place]) AS distinct_count, max(length(cells[place])) AS max_length
    FROM declared LEFT JOIN records USING (table_name) GROUP BY ALL"""

DELIVERY_SCORECARD = f"""
    SELECT coalesce(array_to_string([name || '/' FOR name IN split(object_key, '/')[:-2][:2]], ''), '') AS folder,
        count(*) AS file_count, count(*) FILTER (status = 'loaded') AS loaded_files,
        count(*) FILTER (status = 'partial') AS partial_files, count(*) FILTER (status = 'rejected') AS rejected_files,
        count(*) FILTER (status = 'unreadable') AS unreadable_files,
        count(*) FILTER (status = 'unknown_table') AS unknown_table_files,
        sum(r.rows_read)::BIGINT AS rows_read, sum(r.rows_read - rows_loaded)::BIGINT AS rows_lost
    FROM ({LOAD_REPORT}) r GROUP BY ALL"""

QUARTER_COMPLETENESS = f"""{loaded_delivery_cte()}
    SELECT hire_year, hire_quarter, count(*) AS hires,
        count(*) FILTER (last_modified < next_quarter) AS by_quarter_end,
        count(*) FILTER (last_modified < next_quarter + INTERVAL 30 DAY) AS within_30_days,
        count(*) FILTER (last_modified < next_quarter + INTERVAL 90 DAY) AS within_90_days,
        max(last_modified) AS last_upload
    FROM (SELECT *, date_trunc('quarter', hire_time) + INTERVAL 3 MONTH AS next_quarter FROM {hire_time_sql("loaded")})
    WHERE hire_time IS NOT NULL GROUP BY ALL"""

RELOAD_CHANGES = f"""{loaded_delivery_cte()}
    SELECT table_name, id,
        CASE WHEN s.id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        CASE WHEN s.id = l.id THEN concat_ws(',',
            CASE WHEN s.name IS DISTINCT FROM l.name THEN if(table_name = 'jobs', 'title', 'name') END,
            CASE WHEN s.datetime IS DISTINCT FROM l.datetime THEN 'datetime' END,
            CASE WHEN s.department_id IS DISTINCT FROM l.department_id THEN 'department_id' END,
            CASE WHEN s.job_id IS DISTINCT FROM l.job_id THEN 'job_id' END)
        END AS changed_columns
    FROM {STORED_ROWS} s FULL JOIN loaded l USING (table_name, id) WHERE changed_columns IS DISTINCT FROM ''"""
