-- Planned and actual agents in production per 15-minute interval and team.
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
    SELECT employee_id, activity, duration, CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS s
    FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
spans AS (
    SELECT employee_id, activity, epoch_us(s) AS s, epoch_us(e) AS e, true AS is_plan FROM (
        SELECT * FROM dated QUALIFY rank() OVER (PARTITION BY employee_id, work_date ORDER BY version DESC) = 1
    ) WHERE activity <> 'Remote Work - Unapproved'
    UNION
    SELECT employee_id, activity, epoch_us(s), epoch_us(s) + duration * 1000000, false FROM events
    WHERE s IS NOT NULL AND duration > 0
),
pieces AS (
    SELECT employee_id, coalesce(m.category, activity) AS activity, is_plan, k,
        greatest(s, k * 900000000) AS lo, least(e, (k + 1) * 900000000) AS hi
    FROM (SELECT *, unnest(generate_series(s // 900000000, (e - 1) // 900000000)) AS k FROM spans WHERE e > s)
    LEFT JOIN activity_map m USING (activity)
),
cuts AS (
    SELECT *, lead(moment) OVER (PARTITION BY employee_id, activity, is_plan, k ORDER BY moment) AS next_moment
    FROM (SELECT employee_id, activity, is_plan, k, lo AS moment FROM pieces
          UNION SELECT employee_id, activity, is_plan, k, hi FROM pieces)
),
covered AS (
    SELECT employee_id, k, activity, is_plan, next_moment - moment AS us FROM cuts c
    WHERE EXISTS (SELECT 1 FROM pieces p WHERE p.employee_id = c.employee_id AND p.k = c.k AND p.is_plan = c.is_plan
        AND p.activity IS NOT DISTINCT FROM c.activity AND p.lo <= c.moment AND p.hi >= c.next_moment)
),
minutes AS (
    SELECT employee_id, make_timestamp(k * 900000000) AS interval_start, activity,
        coalesce(sum(us) FILTER (is_plan), 0) / 60e6 AS planned_minutes,
        coalesce(sum(us) FILTER (NOT is_plan), 0) / 60e6 AS actual_minutes
    FROM covered GROUP BY ALL
),
teams AS (SELECT DISTINCT email, record_date, team_name FROM operations_info),
users AS (SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1)
SELECT interval_start, team_name, sum(planned_minutes) / 15 AS planned_agents, sum(actual_minutes) / 15 AS actual_agents
FROM minutes LEFT JOIN users USING (employee_id)
LEFT JOIN teams ON email = username AND record_date = CAST(timezone('America/Denver', timezone('UTC', interval_start)) AS DATE)
WHERE activity = 'Production'
GROUP BY ALL
