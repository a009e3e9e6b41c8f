"""DuckDB SQL for the expected output of the feed monitors once all input has been processed."""

from hireloom.plans.common_sql import DISTINCT_MESSAGES, hire_time_sql

FEED_QUALITY = f"""
    SELECT received_at::DATE AS received_day, sender, count(*) AS message_count,
        count(*) FILTER (m.id IS NULL) AS null_ids, count(*) FILTER (hire_time IS NULL) AS undated,
        count(*) FILTER (d.id IS NULL) AS bad_departments, count(*) FILTER (j.id IS NULL) AS bad_jobs,
        count(hire_time) FILTER (m.id IS NOT NULL AND d.id IS NOT NULL AND j.id IS NOT NULL) AS clean
    FROM {hire_time_sql(DISTINCT_MESSAGES)} m LEFT JOIN departments d ON d.id = department_id LEFT JOIN jobs j ON j.id = job_id
    GROUP BY ALL"""

CLOSED_QUARTER_ALERTS = f"""
    SELECT message_id, id, hire_year, hire_quarter,
        (received_at::DATE - (date_trunc('quarter', hire_time) + INTERVAL 3 MONTHS)::DATE + 1)::INT AS days_late
    FROM {hire_time_sql(DISTINCT_MESSAGES)} WHERE date_trunc('quarter', received_at) > date_trunc('quarter', hire_time)"""
