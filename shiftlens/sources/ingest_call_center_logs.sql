-- Clean queue call table: distinct rows with Monday week start and department.
SELECT c.contact_id, c.call_timestamp, c.skill, c.speed_of_answer, c.handle_time, c.time_to_abandon,
    CAST(date_trunc('week', c.call_timestamp) AS DATE) AS week_start,
    COALESCE(m.department, 'Other') AS department
FROM (SELECT DISTINCT * FROM call_center_logs) c
LEFT JOIN skill_map m ON c.skill = m.skill
