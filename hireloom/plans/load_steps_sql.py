"""DuckDB SQL equivalents of the intermediate import results."""

from hireloom.plans.common_sql import PARSED_DELIVERY, loaded_delivery_cte

OBJECT_STEMS = f"WITH {PARSED_DELIVERY} SELECT object_key, stem IS NOT NULL AS is_csv, stem FROM objects"

CSV_FILES = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, last_modified, octet_length(content) AS size_bytes FROM objects WHERE stem IS NOT NULL"""

ROUTED_CSV_FILES = f"WITH {PARSED_DELIVERY} SELECT object_key, table_name FROM objects WHERE stem IS NOT NULL"

FILE_READABILITY = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, if(o.table_name IS NULL, 'unknown_table', file_fault) AS file_fault,
        count(record_no) AS record_count
    FROM objects o LEFT JOIN files USING (object_key) LEFT JOIN records USING (object_key)
    WHERE stem IS NOT NULL GROUP BY ALL"""

RECORDS_PER_TABLE = f"""
    WITH {PARSED_DELIVERY}
    SELECT table_name, count(DISTINCT object_key) AS file_count, count(record_no) AS record_count
    FROM files LEFT JOIN records USING (object_key, table_name) WHERE file_fault IS NULL GROUP BY ALL"""

FILE_FIELDS = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, record_no, table_name, id_text, if(table_name = 'jobs', NULL, name) AS name_text,
        if(table_name = 'jobs', name, NULL) AS title_text, datetime AS datetime_text,
        department_text AS department_id_text, job_text AS job_id_text
    FROM records"""

NULL_MARKER_USAGE = f"""
    WITH {PARSED_DELIVERY}
    SELECT table_name, field_no::INT AS field_no, marker, count(*) AS field_count
    FROM (
        SELECT table_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS marker, unnest(cells) AS cell
        FROM records)
    WHERE cell IS NULL GROUP BY ALL"""

TYPED_RECORDS = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, record_no, table_name, id, if(table_name = 'jobs', NULL, r.name) AS name,
        if(table_name = 'jobs', r.name, NULL) AS title, datetime, department_id, job_id, fault
    FROM records r"""

PRIMARY_KEY_VIOLATIONS = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, record_no, table_name, id, coalesce(fault, 'repeated_id') AS violation
    FROM records WHERE fault IS DISTINCT FROM 'malformed'
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY table_name, id ORDER BY object_key, record_no) > 1"""

UNIQUE_LABEL_VIOLATIONS = f"""
    WITH {PARSED_DELIVERY}
    SELECT object_key, record_no, table_name, id, name AS label
    FROM records WHERE fault IS NULL AND name IS NOT NULL AND table_name <> 'hired_employees'
    QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY object_key, record_no) > 1"""

BATCH_OUTCOMES = f"""{loaded_delivery_cte()}
    SELECT object_key, batch_no, coalesce(batch_no < first_bad.batch_no, true) AS kept, count(*) AS record_count
    FROM records LEFT JOIN stops USING (object_key) GROUP BY ALL"""
