-- Every scheduled segment of the newest version with the events that overlap it.
WITH segments AS (
    SELECT employee_id, activity, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s,
        CASE WHEN regexp_full_match(end_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(end_time, 1, 19) || '.' || rpad(substr(end_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS e,
        CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS version
    FROM (SELECT DISTINCT * FROM planned_activity)
),
dated AS (
    SELECT *, CAST(s AS DATE) AS work_date FROM segments
    WHERE s IS NOT NULL AND e IS NOT NULL AND version IS NOT NULL
),
events AS (
    SELECT employee_id, activity, start_time, duration, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s
    FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
planned AS (
    SELECT DISTINCT employee_id, p.activity, s, e, coalesce(m.category, p.activity) AS category FROM (
        SELECT * FROM dated QUALIFY rank() OVER (PARTITION BY employee_id, work_date ORDER BY version DESC) = 1
    ) p LEFT JOIN activity_map m USING (activity)
    WHERE p.activity <> 'Remote Work - Unapproved' AND e > s
),
actual AS (
    SELECT employee_id, v.activity, start_time, s, s + to_microseconds(duration * 1000000) AS e, coalesce(m.category, v.activity) AS category
    FROM events v LEFT JOIN activity_map m USING (activity)
    WHERE s IS NOT NULL AND duration > 0
)
SELECT p.employee_id, p.activity AS planned_activity, p.s AS planned_start, p.e AS planned_end, a.activity, a.start_time,
    CASE WHEN a.s IS NULL THEN 0 ELSE epoch_us(least(p.e, a.e)) - epoch_us(greatest(p.s, a.s)) END / 1000000.0::DOUBLE AS overlap_seconds,
    coalesce(p.category = a.category, false) AS followed
FROM planned p LEFT JOIN actual a ON a.employee_id = p.employee_id AND a.s < p.e AND a.e > p.s
