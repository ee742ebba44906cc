-- Share of each team's scheduled time per week not spent on an activity of its work groups.
WITH segments AS (
    SELECT employee_id, activity, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s,
        CASE WHEN regexp_full_match(end_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(end_time, 1, 19) || '.' || rpad(substr(end_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS e,
        CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS version
    FROM (SELECT DISTINCT * FROM planned_activity)
),
dated AS (
    SELECT *, CAST(s AS DATE) AS work_date FROM segments
    WHERE s IS NOT NULL AND e IS NOT NULL AND version IS NOT NULL
),
events AS (
    SELECT employee_id, activity, duration, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s
    FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
teams AS (SELECT DISTINCT email, record_date, team_name FROM operations_info),
users AS (SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1),
pairs AS (
    SELECT DISTINCT team_name, unnest(activities) AS activity
    FROM (SELECT unnest(team_names) AS team_name, activities FROM activity_groups)
),
planned AS (
    SELECT employee_id, CAST(timezone('America/Denver', timezone('UTC', s)) AS DATE) AS day, epoch_us(s) AS s, epoch_us(e) AS e FROM (
        SELECT * FROM dated QUALIFY rank() OVER (PARTITION BY employee_id, work_date ORDER BY version DESC) = 1
    ) WHERE activity <> 'Remote Work - Unapproved' AND e > s
),
ahead AS (
    SELECT *, max(e) OVER (PARTITION BY employee_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done
    FROM planned
),
sides AS (
    SELECT day, team_name, greatest(e - greatest(s, coalesce(done, s)), 0) AS planned_us, 0 AS productive_us
    FROM ahead JOIN users USING (employee_id) JOIN teams ON email = username AND record_date = day
    WHERE team_name IN (SELECT unnest(team_names) FROM activity_groups)
    UNION ALL
    SELECT record_date, team_name, 0, duration * 1000000
    FROM events JOIN users USING (employee_id) JOIN teams ON email = username AND record_date = CAST(timezone('America/Denver', timezone('UTC', s)) AS DATE)
    JOIN pairs USING (team_name, activity)
    WHERE duration >= 0
)
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, team_name, sum(planned_us) / 3600e6 AS scheduled_hours,
    sum(productive_us) / 3600e6 AS productive_hours,
    100 * (sum(planned_us) - sum(productive_us)) / nullif(sum(planned_us), 0) AS shrinkage_pct
FROM sides GROUP BY ALL
