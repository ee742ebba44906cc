-- Weekly handled hours of a department's calls against the productive hours of its teams, event by event.
WITH captures AS (
    SELECT *, CAST(timezone('America/Denver', CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AT TIME ZONE 'UTC') AS DATE) AS activity_date FROM activity_log
),
users AS (
    SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1
),
pairs AS (
    SELECT DISTINCT group_name, team_name, activity
    FROM (SELECT group_name, unnest(team_names) AS team_name, activities FROM activity_groups), unnest(activities) AS a(activity)
),
newest AS (
    SELECT * FROM captures WHERE activity_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time ORDER BY period DESC, duration DESC NULLS LAST) = 1
),
events AS (
    SELECT DISTINCT n.employee_id, n.activity, start_time, activity_date, duration, t.department
    FROM newest n
    JOIN users USING (employee_id)
    JOIN operations_info o ON o.email = username AND o.record_date = activity_date
    JOIN pairs p ON p.team_name = o.team_name AND p.activity = n.activity
    JOIN team_departments t ON t.team_name = o.team_name
),
delivered AS (
    SELECT CAST(date_trunc('week', activity_date) AS DATE) AS week_start, department,
        coalesce(sum(duration), 0) / 3600.0::DOUBLE AS productive_hours, count(DISTINCT employee_id) AS agents
    FROM events GROUP BY 1, 2
),
handled AS (
    SELECT CAST(date_trunc('week', timezone('America/Denver', call_timestamp AT TIME ZONE 'UTC')) AS DATE) AS week_start,
        coalesce(department, 'Other') AS department, count(*) AS calls, coalesce(sum(handle_time), 0) / 3600.0::DOUBLE AS handled_hours
    FROM call_center_logs LEFT JOIN skill_map USING (skill) GROUP BY 1, 2
)
SELECT week_start, department, coalesce(calls, 0) AS calls, coalesce(handled_hours, 0) AS handled_hours,
    coalesce(productive_hours, 0) AS productive_hours, coalesce(agents, 0) AS agents,
    100 * coalesce(handled_hours, 0) / nullif(productive_hours, 0) AS utilization_pct
FROM handled FULL JOIN delivered USING (week_start, department)
