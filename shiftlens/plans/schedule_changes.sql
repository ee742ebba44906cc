-- What each re-published schedule version changed for an employee's day.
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
versions AS (
    SELECT employee_id, work_date, version,
        min(s) FILTER (activity <> 'Remote Work - Unapproved') AS planned_start,
        max(e) FILTER (activity <> 'Remote Work - Unapproved') AS planned_end,
        coalesce(string_agg(DISTINCT activity || '|' || s || '|' || e, ';' ORDER BY activity || '|' || s || '|' || e)
            FILTER (activity <> 'Remote Work - Unapproved'), '') AS plan
    FROM dated GROUP BY ALL
)
SELECT v.employee_id, v.work_date, v.version, v.planned_start, v.planned_end,
    p.version AS prev_version, p.planned_start AS prev_start, p.planned_end AS prev_end,
    v.plan <> p.plan AS changed, CAST(v.work_date - v.version AS INTEGER) AS notice_days
FROM versions v
JOIN versions p ON p.employee_id = v.employee_id AND p.work_date = v.work_date AND p.version < v.version
QUALIFY row_number() OVER (PARTITION BY v.employee_id, v.work_date, v.version ORDER BY p.version DESC) = 1
