-- Maximal runs of consecutive days with identical roster attributes per email; days
-- with several distinct attribute rows are left out and break runs.
WITH days AS (
    SELECT DISTINCT email, record_date, supervisor_name, team_name, department, company_name,
        employment_status, role_function
    FROM operations_info
),
single AS (
    SELECT * FROM days
    QUALIFY count(*) OVER (PARTITION BY email, record_date) = 1
),
runs AS (
    SELECT *, record_date - CAST(row_number() OVER (
        PARTITION BY email, supervisor_name, team_name, department, company_name, employment_status, role_function
        ORDER BY record_date) AS INTEGER) AS run_id
    FROM single
)
SELECT email, min(record_date) AS valid_from, max(record_date) AS valid_to,
    supervisor_name, team_name, department, company_name, employment_status, role_function
FROM runs
GROUP BY email, run_id, supervisor_name, team_name, department, company_name, employment_status, role_function
ORDER BY 1, 2
