"""DuckDB SQL for the expected output of the feed ingestion streams once all input has been processed."""

from hireloom.plans.common_sql import MERGED_HIRES, DISTINCT_MESSAGES

CURRENT_HIRES = f"""
    SELECT * RENAME (message_id AS last_message_id),
        (SELECT count(*) FROM {DISTINCT_MESSAGES} m WHERE m.id = h.id) AS message_count
    FROM {MERGED_HIRES} h"""

MESSAGE_VERDICTS = f"""
    SELECT message_id, id, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN id IN (SELECT id FROM hired_employees) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY id ORDER BY received_at, message_id) > 1 THEN 'repeated_id'
        ELSE 'accepted'
    END AS verdict
    FROM {DISTINCT_MESSAGES}"""
