-- Most calls in progress at one moment per date and department: the calls open at each start and at midnight.
WITH calls AS (
    SELECT coalesce(m.department, 'Other') AS department, c.call_timestamp AS s,
        c.call_timestamp + to_seconds(greatest(coalesce(speed_of_answer, 0), 0) + greatest(coalesce(handle_time, 0), 0)
            + greatest(coalesce(time_to_abandon, 0), 0)) AS e
    FROM (SELECT DISTINCT * FROM call_center_logs) c LEFT JOIN skill_map m ON m.skill = c.skill
),
moments AS (
    SELECT department, s AS moment FROM calls WHERE e > s
    UNION
    SELECT department, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))
    FROM calls WHERE e > s
),
counted AS (
    SELECT m.department, m.moment, count(*) AS calls
    FROM moments m JOIN calls c ON c.department = m.department AND c.s <= m.moment AND c.e > m.moment
    GROUP BY ALL
)
SELECT CAST(moment AS DATE) AS call_date, department, calls AS peak_calls, moment AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE), department ORDER BY calls DESC, moment) = 1
