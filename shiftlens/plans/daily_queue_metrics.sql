-- Queue metrics per UTC call date and department over all dates; unrounded.
SELECT
    CAST(c.call_timestamp AS DATE) AS call_date,
    COALESCE(m.department, 'Other') AS department,
    count(*) FILTER (WHERE speed_of_answer <= 30) * CAST(100 AS DOUBLE) / NULLIF(count(handle_time), 0) AS service_level,
    count(*) AS total_calls,
    CAST(sum(handle_time) AS DOUBLE) / NULLIF(count(handle_time), 0) AS avg_handle_time,
    count(*) FILTER (WHERE time_to_abandon >= 30) * CAST(100 AS DOUBLE) / count(*) AS abandon_rate
FROM call_center_logs c
LEFT JOIN skill_map m ON c.skill = m.skill
GROUP BY 1, 2
ORDER BY 1, 2
