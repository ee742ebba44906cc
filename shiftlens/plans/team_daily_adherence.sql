-- Adherence per roster team and day from each employee's newest adherence capture.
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
),
users AS (
    SELECT employee_id, max(username) AS username FROM employee_info GROUP BY 1
),
rostered AS (
    SELECT n.*, o.team_name,
        (n.in_adherence IS NOT NULL AND n.non_adherence IS NOT NULL) AS both_known
    FROM newest n
    JOIN users u ON u.employee_id = n.employee_id
    JOIN operations_info o ON o.email = u.username AND o.record_date = n.record_date
)
SELECT record_date, team_name, count(DISTINCT employee_id) AS employees,
    CAST(COALESCE(sum(in_adherence) FILTER (WHERE both_known), 0) AS BIGINT) AS in_adherence,
    CAST(COALESCE(sum(non_adherence) FILTER (WHERE both_known), 0) AS BIGINT) AS non_adherence,
    sum(in_adherence) FILTER (WHERE both_known) * CAST(100 AS DOUBLE)
        / NULLIF(sum(in_adherence + non_adherence) FILTER (WHERE both_known), 0) AS adherence_pct
FROM rostered
GROUP BY 1, 2
ORDER BY 1, 2
