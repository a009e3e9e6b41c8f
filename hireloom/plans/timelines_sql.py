"""DuckDB SQL equivalents of the hiring time series jobs."""

from hireloom.plans.common_sql import DATED_HIRES_OF_KNOWN_DEPARTMENTS, KNOWN_JOB

_HIRE_COUNT_CTES = f"""
    hires AS {DATED_HIRES_OF_KNOWN_DEPARTMENTS},
    daily AS (SELECT department_id, hire_year, hire_day, count(*) AS hires FROM hires GROUP BY ALL),
    quarterly AS (
        SELECT department_id, hire_year, hire_quarter, hire_year * 4 + hire_quarter AS place, count(*) AS hires
        FROM hires GROUP BY ALL)"""

ABOVE_MEAN_STREAKS = f"""
    WITH {_HIRE_COUNT_CTES},
    above AS (SELECT *, avg(hires) OVER (PARTITION BY place) AS mean_hired FROM quarterly QUALIFY hires > mean_hired),
    starts AS (
        FROM above QUALIFY lag(place) OVER (PARTITION BY department_id ORDER BY place) IS DISTINCT FROM place - 1)
    SELECT a.department_id, a.hire_year, a.hire_quarter, a.hires AS total_hired, a.mean_hired,
        a.place - s.place + 1 AS streak
    FROM above a ASOF JOIN starts s ON a.department_id = s.department_id AND a.place >= s.place"""

QUARTERLY_HIRING_GROWTH = f"""
    WITH {_HIRE_COUNT_CTES}
    SELECT q.department_id, q.hire_year, q.hire_quarter, q.hires, coalesce(p.hires, 0) AS previous_quarter_hires,
        coalesce(y.hires, 0) AS previous_year_hires, (q.hires - y.hires) / y.hires AS yearly_growth
    FROM quarterly q
    LEFT JOIN quarterly p ON p.department_id = q.department_id AND p.place = q.place - 1
    LEFT JOIN quarterly y ON y.department_id = q.department_id AND y.place = q.place - 4"""

DAILY_RUNNING_HIRES = f"""
    WITH {_HIRE_COUNT_CTES}
    SELECT department_id, hire_day, hires,
        (sum(hires) OVER (PARTITION BY department_id, hire_year ORDER BY hire_day))::BIGINT AS year_to_date,
        (sum(hires) OVER (PARTITION BY department_id ORDER BY hire_day RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT
            AS trailing_28_days
    FROM daily"""

HIRING_SPIKE_DAYS = f"""
    WITH {_HIRE_COUNT_CTES},
    calendar AS (
        SELECT department_id, hire_year,
            unnest(generate_series(make_date(hire_year, 1, 1), make_date(hire_year, 12, 31), INTERVAL 1 DAY))::DATE
                AS hire_day
        FROM (SELECT DISTINCT department_id, hire_year FROM daily)),
    filled AS (
        SELECT * REPLACE (coalesce(hires, 0) AS hires)
        FROM calendar LEFT JOIN daily USING (department_id, hire_year, hire_day))
    SELECT department_id, hire_day, hires, avg(hires) OVER that_year AS daily_mean,
        (hires - avg(hires) OVER that_year) / nullif(stddev_pop(hires) OVER that_year, 0) AS z_score
    FROM filled WINDOW that_year AS (PARTITION BY department_id, hire_year) QUALIFY hires >= 3 AND z_score > 4"""

HIRING_WAVES = f"""
    WITH paused AS (
        SELECT *, hire_day - lag(hire_day) OVER (PARTITION BY department_id, job_id ORDER BY hire_day) AS pause
        FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS} WHERE {KNOWN_JOB}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 14) OVER (PARTITION BY department_id, job_id ORDER BY hire_day) AS wave
        FROM paused)
    SELECT department_id, job_id, min(hire_day) AS first_day, max(hire_day) AS last_day, count(*) AS hires
    FROM numbered GROUP BY department_id, job_id, wave"""

HIRING_MILESTONES = f"""
    SELECT department_id, hire_year, len(times) AS hires, times[(25 * hires + 99) // 100] AS p25_time,
        times[(50 * hires + 99) // 100] AS p50_time, times[(90 * hires + 99) // 100] AS p90_time
    FROM (
        SELECT department_id, hire_year, list(hire_time ORDER BY hire_time) AS times
        FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS} GROUP BY ALL)"""

DEPARTMENT_HIRING_TREND = f"""
    WITH monthly AS (
        SELECT department_id, date_diff('month', DATE '2017-01-01', hire_day) AS x, count(*) AS hires
        FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS} WHERE hire_year BETWEEN 2017 AND 2021 GROUP BY ALL),
    filled AS (
        SELECT department_id, x, coalesce(hires, 0) AS y
        FROM (SELECT DISTINCT department_id, unnest(range(60)) AS x FROM monthly)
        LEFT JOIN monthly USING (department_id, x))
    SELECT department_id, sum(y)::BIGINT AS hires, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM filled GROUP BY ALL"""
