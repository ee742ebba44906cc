-- Queue metrics per Monday-start week and department, from the Monday of the week
-- that contains (latest call date - 13 weeks) onward; unrounded.
WITH calls AS (
    SELECT c.*, COALESCE(m.department, 'Other') AS department
    FROM call_center_logs c
    LEFT JOIN skill_map m ON c.skill = m.skill
    WHERE c.call_timestamp >= (
        SELECT date_trunc('week', CAST(max(call_timestamp) AS DATE) - INTERVAL 91 DAY)
        FROM call_center_logs
    )
)
SELECT
    CAST(date_trunc('week', call_timestamp) AS DATE) AS week_start,
    department,
    count(*) FILTER (WHERE speed_of_answer <= 30) * CAST(100 AS DOUBLE) / NULLIF(count(handle_time), 0) AS service_level,
    count(*) AS total_calls,
    CAST(sum(handle_time) AS DOUBLE) / NULLIF(count(handle_time), 0) AS avg_handle_time,
    count(*) FILTER (WHERE time_to_abandon >= 30) * CAST(100 AS DOUBLE) / count(*) AS abandon_rate
FROM calls
GROUP BY 1, 2
ORDER BY 1 DESC, 2
