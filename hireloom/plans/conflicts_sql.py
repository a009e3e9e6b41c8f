"""DuckDB reference queries for the key conflicts in a delivery."""

from hireloom.plans.common_sql import (
    PARSED_DELIVERY,
    loaded_delivery_cte,
    reachability_cte,
)

DUPLICATE_IDS = f"""
    WITH {PARSED_DELIVERY}
    SELECT table_name, id, count(*) AS record_count, count(DISTINCT object_key) AS file_count,
        count(DISTINCT (name, datetime, department_id, job_id)) AS version_count,
        min(object_key) AS first_object_key, first(record_no ORDER BY object_key, record_no) AS first_record_no
    FROM records WHERE fault IS NULL GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_LOOKUP_LABELS = f"""
    WITH {PARSED_DELIVERY}
    SELECT table_name, name AS label, count(*) AS record_count, count(DISTINCT id) AS id_count,
        first(id ORDER BY object_key, record_no) AS first_id
    FROM records WHERE fault IS NULL AND name IS NOT NULL AND table_name <> 'hired_employees'
    GROUP BY ALL HAVING count(*) > 1"""

FILE_CONFLICT_GROUPS = f"""
    WITH RECURSIVE {PARSED_DELIVERY},
    links AS MATERIALIZED (
        SELECT x.object_key AS a, y.object_key AS b FROM claims x JOIN claims y USING (claim)
        UNION SELECT object_key, object_key FROM files WHERE file_fault IS NULL),
    {reachability_cte("links")}
    SELECT object_key, table_name, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach JOIN files ON object_key = node GROUP BY object_key, table_name"""

BLOCKING_FILES = f"""{loaded_delivery_cte()},
    held AS (SELECT claim, object_key AS blocking_file FROM claims SEMI JOIN loaded USING (object_key, record_no))
    SELECT object_key, batch_no, blocking_file, count(DISTINCT claim) AS clashing_keys, min(claim) AS example
    FROM claims JOIN stops USING (object_key) JOIN held USING (claim)
    WHERE batch_no = first_bad.batch_no AND blocking_file < object_key GROUP BY ALL"""
