-- Export detail rows with parsed times and the agent name carried down from markers.
WITH data_rows AS (
    SELECT * FROM report_export WHERE row_no > 7
),
ends AS (
    SELECT source_id, min(row_no) AS end_row
    FROM data_rows WHERE c2 IS NULL OR regexp_full_match(c2, '\s*')
    GROUP BY 1
),
kept AS (
    SELECT r.*, COALESCE(lower(substr(r.c4, 1, 3)) = 'id:', false) AS is_marker
    FROM data_rows r LEFT JOIN ends e ON e.source_id = r.source_id
    WHERE e.end_row IS NULL OR r.row_no < e.end_row
),
named AS (
    SELECT *, last_value(CASE WHEN is_marker THEN c2 END IGNORE NULLS) OVER (
        PARTITION BY source_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name
    FROM kept
),
details AS (
    SELECT source_id, row_no, name, c2 AS activity, CASE WHEN regexp_full_match(c4, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(c4, 1, 19) || '.' || rpad(substr(c4, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS start_time, CASE WHEN regexp_full_match(c8, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(c8, 1, 19) || '.' || rpad(substr(c8, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END AS end_time
    FROM named WHERE NOT is_marker
)
SELECT * FROM details WHERE start_time IS NOT NULL AND end_time IS NOT NULL
ORDER BY source_id, row_no
