-- Seconds and event counts per employee, UTC start date and activity label, from the
-- newest capture of each event.
WITH newest AS (
    SELECT * FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
events AS (
    SELECT *, CAST(CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS DATE) AS start_date FROM newest
)
SELECT employee_id, start_date, activity, CAST(sum(duration) AS BIGINT) AS seconds, count(*) AS events
FROM events
WHERE start_date IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
