-- Calls per department and week, zero-filled between each department's first and
-- last week, with the change against the previous week.
WITH counts AS (
    SELECT COALESCE(m.department, 'Other') AS department,
           CAST(date_trunc('week', c.call_timestamp) AS DATE) AS week_start,
           count(*) AS calls
    FROM call_center_logs c
    LEFT JOIN skill_map m ON c.skill = m.skill
    GROUP BY 1, 2
),
spans AS (
    SELECT department, min(week_start) AS first_week, max(week_start) AS last_week
    FROM counts GROUP BY 1
),
weeks AS (
    SELECT s.department, CAST(w.week_start AS DATE) AS week_start
    FROM spans s,
         LATERAL (SELECT unnest(generate_series(s.first_week, s.last_week, INTERVAL 7 DAY)) AS week_start) w
),
filled AS (
    SELECT w.department, w.week_start, COALESCE(c.calls, 0) AS calls
    FROM weeks w
    LEFT JOIN counts c ON c.department = w.department AND c.week_start = w.week_start
),
with_prev AS (
    SELECT department, week_start, calls,
           lag(calls) OVER (PARTITION BY department ORDER BY week_start) AS prev_calls
    FROM filled
)
SELECT department, week_start, CAST(calls AS BIGINT) AS calls, CAST(prev_calls AS BIGINT) AS prev_calls,
       (calls - prev_calls) * CAST(100 AS DOUBLE) / NULLIF(prev_calls, 0) AS change_pct
FROM with_prev
ORDER BY 1, 2
