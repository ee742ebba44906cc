-- Newest activity events split into the 15-minute intervals they overlap, with minutes
-- of overlap per piece.
WITH newest AS (
    SELECT * FROM activity_log
    QUALIFY row_number() OVER (PARTITION BY employee_id, activity, start_time
                               ORDER BY period DESC NULLS LAST, duration DESC NULLS LAST) = 1
),
spans AS (
    SELECT employee_id, activity, start_time, epoch_us(CASE WHEN regexp_full_match(start_time, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9}') THEN try_strptime(substr(start_time, 1, 19) || '.' || rpad(substr(start_time, 21, 6), 6, '0'), '%m-%d-%Y %H:%M:%S.%f') END) AS s_us, duration
    FROM newest
),
bounds AS (
    SELECT *, s_us + duration * 1000000 AS e_us, s_us // 900000000 AS ks,
        greatest(s_us // 900000000, (s_us + duration * 1000000 - 1) // 900000000) AS ke
    FROM spans
    WHERE s_us IS NOT NULL AND duration IS NOT NULL AND duration >= 0
),
pieces AS (
    SELECT b.employee_id, b.activity, b.start_time, k,
        least(b.e_us, (k + 1) * 900000000) - greatest(b.s_us, k * 900000000) AS us
    FROM bounds b, LATERAL (SELECT unnest(generate_series(b.ks, b.ke)) AS k) g
)
SELECT employee_id, activity, start_time, make_timestamp(k * 900000000) AS interval_start,
    us / CAST(60000000 AS DOUBLE) AS minutes
FROM pieces
ORDER BY 1, 2, 3, 4
