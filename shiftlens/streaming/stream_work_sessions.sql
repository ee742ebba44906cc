-- Work sessions from all captures that were stored within seven days of their end.
WITH captures AS (
    SELECT employee_id, s, s + to_microseconds(duration * 1000000) AS e, period
    FROM (SELECT *, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM activity_log) WHERE s IS NOT NULL AND duration >= 0
),
counted AS (
    SELECT *, max(e) OVER (PARTITION BY employee_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM captures WHERE period <= e + INTERVAL 7 DAY
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE latest IS NULL OR s > latest + INTERVAL 30 MINUTE)
        OVER (PARTITION BY employee_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS session
    FROM counted
)
SELECT employee_id, min(s) AS session_start, max(e) AS session_end FROM numbered GROUP BY employee_id, session
