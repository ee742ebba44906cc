-- Distinct activity captures stored more than seven days after their event ended.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s FROM activity_log
),
lags AS (
    SELECT employee_id, activity, start_time, duration, period,
        (epoch_us(period) - epoch_us(s) - duration * 1000000) / CAST(3600000000 AS DOUBLE) AS lag_hours
    FROM parsed
    WHERE s IS NOT NULL AND duration IS NOT NULL
)
SELECT DISTINCT * FROM lags WHERE lag_hours > 168
ORDER BY employee_id, start_time, period
