-- Minutes between each employee-day's first scheduled start (newest version, work
-- segments only) and first actual start of a newest activity capture that UTC day.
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
    
    QUALIFY rank() OVER (PARTITION BY employee_id, work_date ORDER BY version DESC) = 1
),
planned AS (
    SELECT employee_id, work_date, min(start_time) AS planned_start
    FROM newest WHERE activity IS NOT NULL AND activity <> 'Remote Work - Unapproved'
    GROUP BY 1, 2
),
captures AS (
    SELECT employee_id, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
actual AS (
    SELECT employee_id, CAST(s AS DATE) AS work_date, min(s) AS actual_start
    FROM captures WHERE s IS NOT NULL GROUP BY 1, 2
)
SELECT p.employee_id, p.work_date, p.planned_start, a.actual_start,
    (epoch_us(a.actual_start) - epoch_us(p.planned_start)) / CAST(60000000 AS DOUBLE) AS late_minutes
FROM planned p
LEFT JOIN actual a ON a.employee_id = p.employee_id AND a.work_date = p.work_date
ORDER BY 1, 2
