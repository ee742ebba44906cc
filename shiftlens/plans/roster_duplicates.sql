-- Roster days listed more than once for one email, with row and distinct team counts.
SELECT email, record_date, count(*) AS rows, count(DISTINCT team_name) AS teams
FROM operations_info
GROUP BY 1, 2
HAVING count(*) >= 2
ORDER BY 1, 2
