-- Clean adherence table: one row per distinct input row with a readable day.
WITH parsed AS (
    SELECT employee_id, first_name, last_name,
        CASE WHEN regexp_full_match(day, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}')
             THEN CAST(try_strptime(day, '%m-%d-%Y') AS DATE) END AS record_date,
        in_adherence, non_adherence, period
    FROM (SELECT DISTINCT * FROM adherence)
)
SELECT * FROM parsed WHERE record_date IS NOT NULL
