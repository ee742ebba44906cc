-- Share of newest activity seconds per America/Denver day and roster team whose
-- (team, activity) pair some work group lists.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM activity_log
),
newest AS (
    SELECT * FROM parsed
    WHERE s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
users AS (
    SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1
),
pairs AS (
    SELECT g.group_name, t.team_name, a.activity
    FROM activity_groups g,
         LATERAL (SELECT unnest(g.team_names) AS team_name) t,
         LATERAL (SELECT unnest(g.activities) AS activity) a
),
located AS (
    SELECT n.employee_id, n.activity, n.start_time, n.duration,
        CAST(timezone('America/Denver', n.s AT TIME ZONE 'UTC') AS DATE) AS activity_date
    FROM newest n
    WHERE n.s IS NOT NULL 
),
rostered AS (
    SELECT l.*, o.team_name
    FROM located l
    JOIN users u ON u.employee_id = l.employee_id
    JOIN operations_info o ON o.email = u.username AND o.record_date = l.activity_date
),
listed AS (
    SELECT DISTINCT team_name, activity FROM pairs
)
SELECT r.activity_date, r.team_name,
    CAST(COALESCE(sum(r.duration), 0) AS BIGINT) AS total_seconds,
    CAST(COALESCE(sum(r.duration) FILTER (WHERE l.team_name IS NOT NULL), 0) AS BIGINT) AS grouped_seconds,
    COALESCE(sum(r.duration) FILTER (WHERE l.team_name IS NOT NULL), 0) * CAST(100 AS DOUBLE)
        / NULLIF(COALESCE(sum(r.duration), 0), 0) AS share_pct
FROM rostered r
LEFT JOIN listed l ON l.team_name = r.team_name AND l.activity = r.activity
GROUP BY 1, 2
ORDER BY 1, 2
