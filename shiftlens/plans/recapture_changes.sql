-- Activity events captured more than once (exact repeats once), with the first and
-- last captured durations.
WITH rows AS (
    SELECT DISTINCT * FROM activity_log
),
ordered AS (
    SELECT *,
        count(*) OVER k AS captures,
        row_number() OVER (PARTITION BY employee_id, activity, start_time
                           ORDER BY period ASC NULLS LAST, duration DESC NULLS LAST) AS first_rn,
        row_number() OVER (PARTITION BY employee_id, activity, start_time
                           ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) AS last_rn
    FROM rows
    WINDOW k AS (PARTITION BY employee_id, activity, start_time)
),
firsts AS (SELECT * FROM ordered WHERE first_rn = 1),
lasts AS (SELECT * FROM ordered WHERE last_rn = 1)
SELECT f.employee_id, f.activity, f.start_time, f.captures,
    f.duration AS first_duration, l.duration AS last_duration,
    (f.duration <> l.duration OR f.duration IS NULL OR l.duration IS NULL) AS changed
FROM firsts f
JOIN lasts l
  ON f.employee_id IS NOT DISTINCT FROM l.employee_id
 AND f.activity IS NOT DISTINCT FROM l.activity
 AND f.start_time IS NOT DISTINCT FROM l.start_time
WHERE f.captures >= 2
ORDER BY 1, 2, 3
