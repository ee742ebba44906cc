-- Current state of each activity event: per employee, activity and exact start text
-- (NULLs equal) the capture of greatest period, ties by greatest duration.
SELECT employee_id, activity, start_time, duration, period
FROM activity_log
QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                           ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
