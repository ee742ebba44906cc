-- Outbound call outcomes per campaign group and termination bucket, from the first of
-- the latest call month minus 3 months; shares and means rounded half up to 2 places.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(call_date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
             THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END AS call_day
    FROM call_results
),
kept AS (
    SELECT p.*,
        CASE
            WHEN lower(campaign_name) LIKE '%lead_tracking%' THEN 'Lead_Tracking'
            WHEN lower(campaign_name) LIKE '%multi_channel%' THEN 'All_Channels'
            WHEN lower(campaign_name) LIKE 'funnel%' THEN 'Funnel_Accounts'
            WHEN campaign_name IN ('Afternoon_Batch', 'Morning_Batch', 'Noon_Batch') THEN 'Batch_Campaigns'
            WHEN lower(campaign_name) LIKE '%manual%' THEN 'Manual_Outreach'
            ELSE 'Other'
        END AS campaign_group,
        COALESCE(o.termination_bucket, 'Other') AS termination_bucket
    FROM parsed p
    LEFT JOIN outcome_map o ON p.termination_code = o.termination_code
    WHERE p.call_day >= (
            SELECT date_trunc('month', max(call_day)) - INTERVAL 3 MONTH FROM parsed
        )
      AND p.total_duration_ms IS NOT NULL
      AND p.wrap_duration_ms IS NOT NULL
      AND p.termination_code IS NOT NULL
      AND p.termination_code NOT IN ('Operator Transfer', 'Operator Transfer (Agent Abandoned)')
),
totals AS (
    SELECT campaign_group, termination_bucket, count(*) AS n,
           sum(total_duration_ms) AS t, sum(wrap_duration_ms) AS w,
           sum(total_duration_ms + wrap_duration_ms) AS e
    FROM kept
    WHERE campaign_group <> 'Other'
    GROUP BY 1, 2
),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY campaign_group) AS g FROM totals
)
SELECT campaign_group, termination_bucket, CAST(n AS BIGINT) AS call_count,
    CAST((20000 * n + g) // (2 * g) AS DOUBLE) / 100 AS pct_of_campaign_calls,
    CAST((200 * t + n) // (2 * n) AS DOUBLE) / 100 AS avg_total_seconds,
    CAST((200 * w + n) // (2 * n) AS DOUBLE) / 100 AS avg_wrap_seconds,
    CAST((200 * e + n) // (2 * n) AS DOUBLE) / 100 AS avg_effective_duration_seconds
FROM shares
ORDER BY 1, 7 DESC, 2
