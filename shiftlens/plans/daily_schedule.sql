-- Earliest scheduled start and latest scheduled end (compared as clock text) per
-- employee-day of June 2025 from the newest schedule version, shifted by -7 hours.
WITH segments AS (
    SELECT employee_id, activity, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS start_time, CASE WHEN regexp_full_match(end_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(end_time, 1, 19) || '.' || rpad(substr(end_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS end_time, CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS version
    FROM (SELECT DISTINCT * FROM planned_activity)
),
dated AS (
    SELECT *, CAST(start_time AS DATE) AS work_date FROM segments
    WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND version IS NOT NULL
),
newest AS (
    SELECT * FROM dated
    WHERE work_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
    QUALIFY rank() OVER (PARTITION BY employee_id, work_date ORDER BY version DESC) = 1
),
work AS (
    SELECT * FROM newest WHERE activity IS NOT NULL AND activity <> 'Remote Work - Unapproved'
),
days AS (
    SELECT employee_id, work_date, min((CAST(epoch_us(start_time) // 1000000 AS BIGINT) % 86400)) AS s, max((CAST(epoch_us(end_time) // 1000000 AS BIGINT) % 86400)) AS e
    FROM work GROUP BY 1, 2
),
users AS (
    SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1
)
SELECT d.work_date,
    lpad(CAST(((d.s + 86400 - 25200) % 86400) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((((d.s + 86400 - 25200) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((d.s + 86400 - 25200) % 86400) % 60 AS VARCHAR), 2, '0') AS scheduled_start,
    lpad(CAST(((d.e + 86400 - 25200) % 86400) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((((d.e + 86400 - 25200) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((d.e + 86400 - 25200) % 86400) % 60 AS VARCHAR), 2, '0') AS scheduled_end,
    u.username, a.supervisor_name, a.team_name, a.department, a.organization, a.employment_status, a.role_function
FROM days d
JOIN users u ON u.employee_id = d.employee_id
JOIN agent_info a ON a.email = u.username AND a.record_date = d.work_date AND a.organization = 'ExampleCorp'
ORDER BY d.work_date, a.team_name, u.username
