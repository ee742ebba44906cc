-- The ten employee ids with the most activity rows and their share of all rows.
WITH counts AS (
    SELECT employee_id, count(*) AS rows FROM activity_log GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, employee_id) AS BIGINT) AS rank, employee_id, rows,
    rows * CAST(100 AS DOUBLE) / (SELECT count(*) FROM activity_log) AS share_pct
FROM counts
ORDER BY rows DESC, employee_id
LIMIT 10
