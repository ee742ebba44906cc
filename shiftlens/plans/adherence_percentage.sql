-- Adherence percentage per employee and day from the newest capture.
WITH days AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}')
             THEN CAST(try_strptime(day, '%m-%d-%Y') AS DATE) END AS record_date
    FROM adherence
),
newest AS (
    SELECT * FROM days
    WHERE record_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, record_date
        ORDER BY period DESC NULLS LAST, in_adherence DESC NULLS LAST, non_adherence DESC NULLS LAST,
                 first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
)
SELECT employee_id, record_date, in_adherence, non_adherence,
    in_adherence * CAST(100 AS DOUBLE) / NULLIF(in_adherence + non_adherence, 0) AS adherence_pct
FROM newest
ORDER BY 1, 2
