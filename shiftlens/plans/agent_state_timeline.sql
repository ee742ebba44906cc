-- Seconds per employee, local day and state: between two cuts of a day the latest started event holds the time.
WITH events AS (
    SELECT employee_id, activity, duration, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s
    FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
spans AS (
    SELECT employee_id, CAST(timezone('America/Denver', timezone('UTC', s)) AS DATE) AS work_date, activity, duration, s, s + to_seconds(duration) AS e
    FROM events WHERE s IS NOT NULL AND duration > 0
),
cuts AS (
    SELECT *, lead(moment) OVER (PARTITION BY employee_id, work_date ORDER BY moment) AS next_moment
    FROM (SELECT employee_id, work_date, s AS moment FROM spans UNION SELECT employee_id, work_date, e FROM spans)
),
held AS (
    SELECT c.employee_id, c.work_date, c.moment, c.next_moment, p.s IS NOT NULL AS accounted, p.activity
    FROM cuts c LEFT JOIN spans p
        ON p.employee_id = c.employee_id AND p.work_date = c.work_date AND p.s <= c.moment AND p.e >= c.next_moment
    WHERE c.next_moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.employee_id, c.work_date, c.moment
                               ORDER BY p.s DESC, p.duration DESC, p.activity DESC NULLS LAST) = 1
),
days AS (SELECT employee_id, work_date, min(s) AS first_login, max(e) AS last_logout FROM spans GROUP BY ALL)
SELECT employee_id, work_date, accounted, activity, sum(epoch_us(next_moment) - epoch_us(moment)) / 1e6 AS seconds,
    first_login, last_logout
FROM held JOIN days USING (employee_id, work_date)
GROUP BY ALL
