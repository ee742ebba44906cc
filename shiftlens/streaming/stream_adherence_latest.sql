-- Current adherence capture per employee and day (day read as MM-dd-yyyy): greatest
-- period, ties by in_adherence, non_adherence, first_name, last_name.
WITH days AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}')
             THEN CAST(try_strptime(day, '%m-%d-%Y') AS DATE) END AS record_date
    FROM adherence
)
SELECT employee_id, first_name, last_name, record_date, in_adherence, non_adherence, period
FROM days
WHERE record_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_id, record_date
    ORDER BY period DESC NULLS LAST, in_adherence DESC NULLS LAST, non_adherence DESC NULLS LAST,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
