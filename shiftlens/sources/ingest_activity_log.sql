-- Clean activity table: one row per distinct input row with a readable start time,
-- the start parsed and its date added.
WITH parsed AS (
    SELECT employee_id, activity, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS start_time, duration, period
    FROM (SELECT DISTINCT * FROM activity_log)
)
SELECT *, CAST(start_time AS DATE) AS start_date FROM parsed WHERE start_time IS NOT NULL
