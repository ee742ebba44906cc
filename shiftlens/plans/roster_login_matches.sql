-- Closest directory logins of roster emails that equal none, by comparing all of them.
WITH emails AS (
    SELECT email, count(*) AS roster_rows FROM (SELECT email FROM operations_info UNION ALL SELECT email FROM agent_info)
    WHERE email NOT IN (SELECT username FROM employee_info) GROUP BY 1
),
pairs AS (
    SELECT DISTINCT email, username, employee_id, levenshtein(trim(lower(email), ' '), trim(lower(username), ' ')) AS distance
    FROM emails, employee_info
),
nearest AS (
    SELECT * FROM pairs WHERE distance <= 2 QUALIFY rank() OVER (PARTITION BY email ORDER BY distance) = 1
),
counted AS (
    SELECT email, count(DISTINCT employee_id) > 1 AS ambiguous FROM nearest GROUP BY 1
)
SELECT DISTINCT e.email, n.username, CAST(n.distance AS INT) AS distance, e.roster_rows, coalesce(c.ambiguous, false) AS ambiguous
FROM emails e LEFT JOIN nearest n USING (email) LEFT JOIN counted c USING (email)
