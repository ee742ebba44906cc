-- Clean outbound call table: one row per distinct input row with a readable call date.
WITH parsed AS (
    SELECT call_id, CASE WHEN regexp_full_match(call_date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END AS call_date, campaign_name, termination_code, total_duration_ms, wrap_duration_ms
    FROM (SELECT DISTINCT * FROM call_results)
)
SELECT * FROM parsed WHERE call_date IS NOT NULL
