-- Tagged events twice: with all captures, and with those stored before the month was closed.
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
    SELECT employee_id, activity, start_time, activity_date, duration FROM captures WHERE activity_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time ORDER BY period DESC, duration DESC NULLS LAST) = 1
),
closed AS (
    SELECT employee_id, activity, start_time, duration AS closed_duration, true AS in_time FROM captures
    WHERE period < date_trunc('month', activity_date) + INTERVAL 1 MONTH + INTERVAL 3 DAY
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time ORDER BY period DESC, duration DESC NULLS LAST) = 1
)
SELECT activity_date, group_name, coalesce(sum(closed_duration), 0) / 3600.0::DOUBLE AS closed_hours,
    coalesce(sum(duration), 0) / 3600.0::DOUBLE AS current_hours, current_hours - closed_hours AS adjustment_hours,
    count(*) FILTER (WHERE in_time IS NULL) AS late_events
FROM newest
LEFT JOIN closed USING (employee_id, activity, start_time)
JOIN users USING (employee_id)
JOIN operations_info o ON o.email = username AND o.record_date = activity_date
JOIN pairs USING (team_name, activity)
GROUP BY 1, 2
