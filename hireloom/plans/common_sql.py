"""Shared SQL fragments for the ``*_sql`` modules.

Each ``*_sql`` module defines DuckDB reference queries for the jobs in its sibling module, using views named after the
tables. The queries favour readability over performance, and the tests compare every job with its reference query.
"""

from hireloom.functions.values import NULL_MARKERS

ISO_DATETIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
)

QUARTER_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (hire_quarter = {quarter}) AS q{quarter}"
    for quarter in (1, 2, 3, 4)
)

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)'
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]|"")*)"(.*)$'
_NULL_MARKER_LITERALS = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def hire_time_sql(relation: str) -> str:
    """Build a subquery that adds the hire time and its date parts to a relation with a ``datetime`` column."""
    return rf"""(
        SELECT *, hire_time::DATE AS hire_day,
            year(hire_time)::INT AS hire_year, quarter(hire_time)::INT AS hire_quarter
        FROM (
            SELECT *, CASE
                WHEN regexp_full_match(datetime, ' *{ISO_DATETIME_PATTERN} *')
                    AND NOT regexp_matches(datetime, '^ *(0000|\S{{10}}[T ](2[4-9]|..:..:[6-9]))')
                THEN try_cast(regexp_replace(trim(datetime, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            END AS hire_time
            FROM {relation}))"""


def normalize_text_sql(text: str) -> str:
    """Build an expression that lowercases text, trims surrounding spaces and collapses repeated spaces."""
    return f"regexp_replace(trim(lower({text}), ' '), ' +', ' ', 'g')"


def quarter_report_sql(
    hires: str, departments: str = "departments", jobs: str = "jobs"
) -> str:
    """Build a query that counts 2021 hires per department name and job title, pivoted by quarter."""
    return f"""
        SELECT d.name AS department, j.title AS job, {QUARTER_COUNT_COLUMNS}
        FROM {hire_time_sql(hires)} h JOIN {departments} d ON d.id = h.department_id JOIN {jobs} j ON j.id = h.job_id
        WHERE hire_year = 2021 GROUP BY ALL"""


def department_totals_sql(hires: str, departments: str = "departments") -> str:
    """Build a query that counts 2021 hires per known department."""
    return f"""
        SELECT d.id AS department_id, d.name AS department_name, count(*) AS total_hired
        FROM {hire_time_sql(hires)} h JOIN {departments} d ON d.id = h.department_id WHERE hire_year = 2021 GROUP BY ALL"""


def above_mean_sql(hires: str, departments: str = "departments") -> str:
    """Build a query for the departments whose 2021 hire count exceeds the mean."""
    return f"FROM ({department_totals_sql(hires, departments)}) QUALIFY total_hired > avg(total_hired) OVER ()"


def _parse_integer_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT)"


HIRES_WITH_TIME = hire_time_sql("hired_employees")

KNOWN_DEPARTMENT = "department_id IN (SELECT id FROM departments)"
KNOWN_JOB = "job_id IN (SELECT id FROM jobs)"

DATED_HIRES_OF_KNOWN_DEPARTMENTS = (
    f"(FROM {HIRES_WITH_TIME} WHERE hire_time IS NOT NULL AND {KNOWN_DEPARTMENT})"
)

STORED_ROWS = """(
    SELECT 'hired_employees' AS table_name, * FROM hired_employees
    UNION ALL BY NAME SELECT 'departments' AS table_name, * FROM departments
    UNION ALL BY NAME SELECT 'jobs' AS table_name, id, title AS name FROM jobs)"""

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM hire_feed)"

LATEST_MESSAGES = f"""(
    FROM {DISTINCT_MESSAGES} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1)"""

MERGED_HIRES = f"""(
    SELECT id, name, datetime, department_id, job_id, message_id FROM {LATEST_MESSAGES}
    UNION ALL BY NAME FROM hired_employees ANTI JOIN hire_feed USING (id))"""

# CTEs: objects, files (with any file-level error), lines and records (typed, from readable files only).
PARSED_DELIVERY = rf"""
    objects AS (
        SELECT *,
            CASE WHEN ends_with(object_key, '.csv') THEN replace(split(object_key, '/')[-1], '.csv', '') END AS stem,
            CASE WHEN stem IN ('departments', 'jobs', 'hired_employees') THEN stem END AS table_name
        FROM bucket_objects),
    texts AS (
        SELECT object_key, last_modified, table_name, regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') AS text,
            regexp_full_match(text, '{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*') AS closed,
            list_filter(regexp_extract_all(text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'),
                lambda line: NOT regexp_full_match(line, '[ \t]*')) AS all_lines
        FROM objects WHERE table_name IS NOT NULL),
    lines AS MATERIALIZED (
        SELECT object_key, record_no,
            list_transform(regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1), lambda field: CASE
                WHEN NOT starts_with(field, '"') THEN field
                ELSE replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2)
            END) AS fields,
            len(fields) > if(table_name = 'hired_employees', 5, 2) AS too_wide
        FROM (
            SELECT object_key, table_name, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS record_no
            FROM texts WHERE closed)),
    files AS MATERIALIZED (
        SELECT object_key, last_modified, table_name, CASE
            WHEN text IS NULL THEN 'invalid_utf8'
            WHEN NOT closed THEN 'unclosed_quote'
            WHEN object_key IN (SELECT object_key FROM lines WHERE too_wide) THEN 'too_many_fields'
        END AS file_fault
        FROM texts),
    records AS MATERIALIZED (
        SELECT object_key, last_modified, table_name, record_no, (record_no + 999) // 1000 AS batch_no, fields, cells,
            cells[1] AS id_text, cells[4] AS department_text, cells[5] AS job_text,
            {_parse_integer_sql("cells[1]")} AS id, cells[2] AS name, cells[3] AS datetime,
            {_parse_integer_sql("cells[4]")} AS department_id, {_parse_integer_sql("cells[5]")} AS job_id,
            CASE
                WHEN list_count([id_text, department_text, job_text]) > list_count([id, department_id, job_id])
                THEN 'malformed'
                WHEN id IS NULL THEN 'null_id'
            END AS fault
        FROM (
            SELECT *, list_transform(fields, lambda text: CASE WHEN text NOT IN ({_NULL_MARKER_LITERALS}) THEN text END) AS cells
            FROM lines JOIN files USING (object_key) WHERE file_fault IS NULL)),
    claims AS (
        SELECT object_key, batch_no, record_no, table_name || ' id ' || id AS claim FROM records WHERE fault IS NULL
        UNION ALL
        SELECT object_key, batch_no, record_no, table_name || ' label ' || name FROM records
        WHERE fault IS NULL AND name IS NOT NULL AND table_name <> 'hired_employees'),
    bad_alone AS (
        SELECT object_key, min({{'record_no': record_no, 'batch_no': batch_no, 'problem': problem}}) AS first_bad
        FROM (
            SELECT object_key, batch_no, record_no, fault AS problem FROM records WHERE fault IS NOT NULL
            UNION ALL
            SELECT object_key, batch_no, record_no, 'repeated ' || claim FROM claims
            QUALIFY row_number() OVER (PARTITION BY object_key, claim ORDER BY record_no) > 1)
        GROUP BY ALL)"""


def loaded_delivery_cte(file_order: str = "object_key") -> str:
    """Build a ``WITH`` clause that adds ``stops`` and ``loaded`` by processing files with shared keys sequentially."""
    return f"""
    WITH RECURSIVE {PARSED_DELIVERY},
    turns AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY {file_order}) AS turn, object_key, shared, first_bad AS own_bad
        FROM (
            SELECT object_key,
                list({{'record_no': record_no, 'batch_no': batch_no, 'problem': 'repeated ' || claim}}) AS shared
            FROM (FROM claims QUALIFY count(DISTINCT object_key) OVER (PARTITION BY claim) > 1) GROUP BY ALL)
        JOIN files USING (object_key) LEFT JOIN bad_alone USING (object_key)),
    walk AS (
        SELECT 0::BIGINT AS turn, NULL::VARCHAR AS object_key,
            NULL::STRUCT(record_no BIGINT, batch_no BIGINT, problem VARCHAR) AS first_bad, []::VARCHAR[] AS taken
        UNION ALL
        SELECT turn, object_key, bad, taken || [c.problem FOR c IN shared IF bad IS NULL OR c.batch_no < bad.batch_no]
        FROM (
            SELECT t.*, w.taken,
                least(own_bad, list_min([c FOR c IN shared IF list_contains(w.taken, c.problem)])) AS bad
            FROM walk w JOIN turns t ON t.turn = w.turn + 1)),
    stops AS (
        SELECT object_key, min(first_bad) AS first_bad
        FROM (SELECT object_key, first_bad FROM walk UNION ALL FROM bad_alone)
        WHERE first_bad IS NOT NULL GROUP BY ALL),
    loaded AS MATERIALIZED (
        FROM records LEFT JOIN stops USING (object_key) WHERE first_bad IS NULL OR batch_no < first_bad.batch_no)"""


def reachability_cte(edges: str) -> str:
    """Build the recursive CTE ``reach(node, origin)`` over ``edges(a, b)``.

    Each node is paired with itself and with smaller nodes that can reach it.
    """
    return f"""
    reach AS (
        SELECT a AS node, a AS origin FROM {edges}
        UNION
        SELECT b, origin FROM reach JOIN {edges} ON a = node WHERE origin < b)"""
