-- Work sessions per employee from newest events: an event opens a new session when it
-- starts more than 30 minutes after the latest end so far.
WITH newest AS (
    SELECT * FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
events AS (
    SELECT employee_id, activity, start_time, duration, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM newest
),
spans AS (
    SELECT *, s + to_seconds(duration) AS e FROM events WHERE s IS NOT NULL AND duration IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN max(e) OVER w IS NULL OR s > max(e) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
    FROM spans
    WINDOW w AS (PARTITION BY employee_id ORDER BY s, e, activity, start_time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY employee_id ORDER BY s, e, activity, start_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT employee_id, min(s) AS session_start, max(e) AS session_end, count(*) AS events,
    CAST(sum(duration) AS BIGINT) AS seconds
FROM numbered
GROUP BY employee_id, session_no
ORDER BY 1, 2
