-- Department and call count of every distinct skill value, NULL included.
SELECT c.skill, COALESCE(m.department, 'Other') AS department, count(*) AS calls
FROM call_center_logs c
LEFT JOIN skill_map m ON c.skill = m.skill
GROUP BY 1, 2
ORDER BY 1
