-- Skill values that no department lists, with call counts and first and last call.
SELECT skill, count(*) AS calls, min(call_timestamp) AS first_call, max(call_timestamp) AS last_call
FROM call_center_logs c
WHERE NOT EXISTS (SELECT 1 FROM skill_map m WHERE m.skill = c.skill)
GROUP BY 1
ORDER BY 1
