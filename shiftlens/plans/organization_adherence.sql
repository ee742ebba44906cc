-- Monthly adherence and headcount on four levels, each worked out from the single days.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(day, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}') THEN CAST(try_strptime(day, '%m-%d-%Y') AS DATE) END AS work_date FROM adherence
),
days AS (
    SELECT * FROM parsed WHERE work_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, work_date ORDER BY period DESC NULLS LAST, in_adherence DESC NULLS LAST, non_adherence DESC NULLS LAST) = 1
),
found AS (
    SELECT d.*, r.record_date AS roster_date, r.supervisor_name, r.team_name, r.department, r.company_name
    FROM days d
    LEFT JOIN (SELECT employee_id, trim(lower(username), ' ') AS login FROM employee_info) u USING (employee_id)
    LEFT JOIN operations_info r ON trim(lower(r.email), ' ') = u.login AND r.record_date <= d.work_date
    QUALIFY row_number() OVER (PARTITION BY employee_id, work_date ORDER BY r.record_date DESC NULLS LAST, r.team_name DESC NULLS LAST,
        r.department DESC NULLS LAST, r.company_name DESC NULLS LAST, r.supervisor_name DESC NULLS LAST) = 1
),
levels AS (
    SELECT 'total' AS level, NULL AS c, NULL AS d, NULL AS t, * FROM found
    UNION ALL SELECT 'company', company_name, NULL, NULL, * FROM found
    UNION ALL SELECT 'department', company_name, department, NULL, * FROM found
    UNION ALL SELECT 'team', company_name, department, team_name, * FROM found
)
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, level, c AS company_name, d AS department, t AS team_name,
    count(DISTINCT employee_id) AS employees, count(*) AS employee_days,
    100.0::DOUBLE * sum(in_adherence) FILTER (WHERE non_adherence IS NOT NULL)
        / nullif(sum(in_adherence + non_adherence), 0) AS adherence_pct
FROM levels GROUP BY ALL
