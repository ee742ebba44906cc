-- Newest adherence capture per employee-day (from the first of the latest adherence
-- month minus 13 months) with the day's roster row and time in service, ready and
-- after-call work; every activity capture counts on the day it starts.
WITH days AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}')
             THEN CAST(try_strptime(day, '%m-%d-%Y') AS DATE) END AS record_date
    FROM adherence
),
cutoff AS (
    SELECT CAST(date_trunc('month', max(record_date)) - INTERVAL 13 MONTH AS DATE) AS d FROM days
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id, record_date
        ORDER BY period DESC NULLS LAST, in_adherence DESC NULLS LAST, non_adherence DESC NULLS LAST,
                 first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
    FROM days
    WHERE record_date >= (SELECT d FROM cutoff)
),
users AS (
    SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1
),
events AS (
    SELECT employee_id, activity, duration,
        CAST(CASE WHEN regexp_full_match(start_time,
                '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}')
             THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'),
                               '%m-%d-%Y %H:%M:%S.%f') END AS DATE) AS start_date
    FROM activity_log
    WHERE activity IN ('In Service', 'Ready', 'After Call Work')
),
totals AS (
    SELECT employee_id, start_date,
        sum(CASE WHEN activity = 'In Service' THEN duration ELSE 0 END) AS in_service,
        sum(CASE WHEN activity = 'Ready' THEN duration ELSE 0 END) AS ready,
        sum(CASE WHEN activity = 'After Call Work' THEN duration ELSE 0 END) AS after_call_work
    FROM events
    WHERE start_date >= (SELECT d FROM cutoff)
    GROUP BY 1, 2
)
SELECT a.first_name, a.last_name, a.record_date, a.in_adherence, a.non_adherence,
    o.supervisor_name, o.team_name, o.department, o.company_name, o.employment_status, o.role_function,
    CAST(t.in_service AS BIGINT) AS in_service, CAST(t.ready AS BIGINT) AS ready,
    CAST(t.after_call_work AS BIGINT) AS after_call_work
FROM ranked a
JOIN users u ON u.employee_id = a.employee_id
JOIN operations_info o ON o.email = u.username AND o.record_date = a.record_date
LEFT JOIN totals t ON t.employee_id = a.employee_id AND t.start_date = a.record_date
WHERE a.rn = 1
ORDER BY a.record_date DESC, a.last_name, a.first_name
