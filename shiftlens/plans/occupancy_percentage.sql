-- Occupancy per employee and UTC start day from the newest capture of each event.
WITH newest AS (
    SELECT * FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
events AS (
    SELECT employee_id, activity, duration,
        CAST(CASE WHEN regexp_full_match(start_time,
                '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}')
             THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'),
                               '%m-%d-%Y %H:%M:%S.%f') END AS DATE) AS start_date
    FROM newest
    WHERE activity IN ('In Service', 'Ready', 'After Call Work')
),
totals AS (
    SELECT employee_id, start_date,
        CAST(COALESCE(sum(duration) FILTER (WHERE activity = 'In Service'), 0) AS BIGINT) AS in_service,
        CAST(COALESCE(sum(duration) FILTER (WHERE activity = 'Ready'), 0) AS BIGINT) AS ready,
        CAST(COALESCE(sum(duration) FILTER (WHERE activity = 'After Call Work'), 0) AS BIGINT) AS after_call_work
    FROM events
    WHERE start_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT employee_id, start_date, in_service, ready, after_call_work,
    (in_service + after_call_work) * CAST(100 AS DOUBLE) / NULLIF(in_service + ready + after_call_work, 0) AS occupancy_pct
FROM totals
ORDER BY 1, 2
