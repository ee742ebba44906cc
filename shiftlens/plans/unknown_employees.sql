-- Employee ids in fact tables that the directory lacks, with row counts per table.
WITH facts AS (
    SELECT 'activity_log' AS table_name, employee_id FROM activity_log
    UNION ALL SELECT 'adherence', employee_id FROM adherence
    UNION ALL SELECT 'planned_activity', employee_id FROM planned_activity
)
SELECT table_name, employee_id, count(*) AS rows
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM employee_info e WHERE e.employee_id = f.employee_id)
GROUP BY 1, 2
ORDER BY 1, 2
