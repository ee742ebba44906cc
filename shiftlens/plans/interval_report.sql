-- Export detail rows split into 15-minute interval pieces with agent name and calendar
-- labels of each piece's start.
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
),
spans AS (
    SELECT *, epoch_us(start_time) // 900000000 AS ks, epoch_us(end_time) // 900000000 AS ke
    FROM details WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
pieces AS (
    SELECT s.*, p AS piece,
        CASE WHEN s.ke > s.ks AND p > 0 THEN make_timestamp((s.ks + p) * 900000000) ELSE s.start_time END AS piece_start,
        CASE WHEN s.ke > s.ks AND p < s.ke - s.ks THEN make_timestamp((s.ks + p + 1) * 900000000) ELSE s.end_time END AS piece_end
    FROM spans s, LATERAL (SELECT unnest(generate_series(0, CASE WHEN s.ke > s.ks THEN s.ke - s.ks ELSE 0 END)) AS p) g
),
labelled AS (
    SELECT *, (epoch_us(piece_start) // 900000000) % 96 AS slot FROM pieces
)
SELECT source_id, row_no, CAST(piece AS BIGINT) AS piece, name, activity,
    strftime(piece_start, '%m/%d/%Y') AS date,
    dayname(piece_start) AS day_of_week,
    round(slot / CAST(96 AS DOUBLE), 5) AS interval_fraction,
    CAST(((slot * 15 // 60) + 11) % 12 + 1 AS VARCHAR) || ':' || lpad(CAST((slot * 15) % 60 AS VARCHAR), 2, '0') || ':00 '
        || CASE WHEN slot * 15 // 60 < 12 THEN 'AM' ELSE 'PM' END AS interval_label,
    (epoch_us(piece_end) - epoch_us(piece_start)) / CAST(60000000 AS DOUBLE) AS duration_minutes
FROM labelled

ORDER BY source_id, row_no, piece
