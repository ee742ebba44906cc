-- Productive hours per America/Denver day, one column per work group, from the newest
-- capture of each event whose UTC start date is on or after the latest start date
-- minus 30 days; hours rounded half up to 2 places.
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
    WHERE n.s IS NOT NULL AND CAST(n.s AS DATE) >= (SELECT CAST(max(s) AS DATE) - INTERVAL 30 DAY FROM parsed)
),
rostered AS (
    SELECT l.*, o.team_name
    FROM located l
    JOIN users u ON u.employee_id = l.employee_id
    JOIN operations_info o ON o.email = u.username AND o.record_date = l.activity_date
),
tagged AS (
    SELECT r.*, p.group_name
    FROM rostered r
    JOIN pairs p ON p.team_name = r.team_name AND p.activity = r.activity
)
SELECT activity_date,
    CAST((200 * sum(CASE WHEN group_name = 'Credit' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS credit_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Support' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS support_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Inbound' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS inbound_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Outbound' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS outbound_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Messaging' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS messaging_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Processing' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS processing_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Verification' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS verification_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Automation' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS automation_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Chat Inbound' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS chat_inbound_hours,
    CAST((200 * sum(CASE WHEN group_name = 'Chat Messaging' THEN duration ELSE 0 END) + 3600) // 7200 AS DOUBLE) / 100 AS chat_messaging_hours
FROM tagged
GROUP BY 1
ORDER BY 1
