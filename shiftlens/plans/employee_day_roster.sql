-- The newest roster row on or before each employee-day, over all logins of the employee.
WITH days AS (
    SELECT employee_id, CASE WHEN regexp_full_match(day, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}') THEN CAST(try_strptime(day, '%m-%d-%Y') AS DATE) END AS work_date FROM adherence
    UNION
    SELECT employee_id, CAST(timezone('America/Denver', s AT TIME ZONE 'UTC') AS DATE)
    FROM (SELECT employee_id, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM activity_log)
),
found AS (
    SELECT d.*, r.record_date AS roster_date, r.supervisor_name, r.team_name, r.department, r.company_name
    FROM days d
    LEFT JOIN (SELECT employee_id, trim(lower(username), ' ') AS login FROM employee_info) u USING (employee_id)
    LEFT JOIN operations_info r ON trim(lower(r.email), ' ') = u.login AND r.record_date <= d.work_date
    QUALIFY row_number() OVER (PARTITION BY employee_id, work_date ORDER BY r.record_date DESC NULLS LAST, r.team_name DESC NULLS LAST,
        r.department DESC NULLS LAST, r.company_name DESC NULLS LAST, r.supervisor_name DESC NULLS LAST) = 1
)
SELECT employee_id, work_date, roster_date, supervisor_name, team_name, department, company_name
FROM found WHERE work_date IS NOT NULL
