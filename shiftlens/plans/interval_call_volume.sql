-- Offered, answered and abandoned calls and mean handle time per 15-minute interval and department.
SELECT
    time_bucket(INTERVAL 15 MINUTE, c.call_timestamp) AS interval_start,
    COALESCE(m.department, 'Other') AS department,
    count(*) AS offered,
    count(speed_of_answer) AS answered,
    count(time_to_abandon) AS abandoned,
    CAST(sum(handle_time) AS DOUBLE) / NULLIF(count(handle_time), 0) AS avg_handle_time
FROM call_center_logs c
LEFT JOIN skill_map m ON c.skill = m.skill
GROUP BY 1, 2
ORDER BY 1, 2
