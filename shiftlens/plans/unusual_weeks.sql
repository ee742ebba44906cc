-- Weekly calls and handle times against the median of the eight weeks before.
WITH calls AS (
    SELECT coalesce(department, 'Other') AS department, CAST(date_trunc('week', call_timestamp) AS DATE) AS week_start, handle_time
    FROM call_center_logs LEFT JOIN skill_map USING (skill)
),
weeks AS (
    SELECT department, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM calls GROUP BY department
),
metrics AS (
    SELECT w.department, w.week_start, 'calls' AS metric, CAST(count(c.department) AS DOUBLE) AS value
    FROM weeks w LEFT JOIN calls c USING (department, week_start) GROUP BY 1, 2
    UNION ALL
    SELECT w.department, w.week_start, 'avg_handle_time', avg(handle_time)
    FROM weeks w LEFT JOIN calls c USING (department, week_start) GROUP BY 1, 2
),
complete AS (
    SELECT * FROM metrics
    WHERE week_start > (SELECT min(week_start) FROM calls) AND week_start < (SELECT max(week_start) FROM calls)
),
based AS (
    SELECT c.department, c.week_start, c.metric, c.value,
        CASE WHEN count(b.value) >= 4 THEN median(b.value) END AS baseline,
        CASE WHEN count(b.value) >= 4 THEN mad(b.value) END AS spread
    FROM complete c
    LEFT JOIN complete b ON b.department = c.department AND b.metric = c.metric AND b.week_start < c.week_start AND b.week_start >= c.week_start - 56
    GROUP BY ALL
)
SELECT *, abs(value - baseline) > 4.5 * spread AS unusual FROM based
