-- First start, last end, logged seconds and event count per employee and UTC start day.
WITH newest AS (
    SELECT * FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
events AS (
    SELECT *, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS start FROM newest
)
SELECT employee_id, CAST(start AS DATE) AS start_date, min(start) AS first_start,
    max(start + to_seconds(COALESCE(duration, 0))) AS last_end,
    CAST(COALESCE(sum(duration), 0) AS BIGINT) AS logged_seconds, count(*) AS events
FROM events
WHERE start IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
