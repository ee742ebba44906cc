-- Employee-days with newest activity but no roster row for the employee's username.
WITH captures AS (
    SELECT employee_id, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
daily AS (
    SELECT employee_id, CAST(s AS DATE) AS start_date, count(*) AS events
    FROM captures WHERE s IS NOT NULL GROUP BY 1, 2
),
users AS (
    SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1
)
SELECT d.employee_id, u.username, d.start_date, d.events
FROM daily d
JOIN users u ON u.employee_id = d.employee_id AND u.username IS NOT NULL
WHERE NOT EXISTS (
    SELECT 1 FROM operations_info o WHERE o.email = u.username AND o.record_date = d.start_date
)
ORDER BY 1, 3
