-- Countable outbound calls per call date, campaign group and termination bucket.
WITH kept AS (
    SELECT
        CASE WHEN regexp_full_match(call_date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
             THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END AS call_day,
        CASE
            WHEN lower(campaign_name) LIKE '%lead_tracking%' THEN 'Lead_Tracking'
            WHEN lower(campaign_name) LIKE '%multi_channel%' THEN 'All_Channels'
            WHEN lower(campaign_name) LIKE 'funnel%' THEN 'Funnel_Accounts'
            WHEN campaign_name IN ('Afternoon_Batch', 'Morning_Batch', 'Noon_Batch') THEN 'Batch_Campaigns'
            WHEN lower(campaign_name) LIKE '%manual%' THEN 'Manual_Outreach'
            ELSE 'Other'
        END AS campaign_group,
        COALESCE(o.termination_bucket, 'Other') AS termination_bucket
    FROM call_results c
    LEFT JOIN outcome_map o ON c.termination_code = o.termination_code
    WHERE c.total_duration_ms IS NOT NULL
      AND c.wrap_duration_ms IS NOT NULL
      AND c.termination_code IS NOT NULL
      AND c.termination_code NOT IN ('Operator Transfer', 'Operator Transfer (Agent Abandoned)')
)
SELECT call_day AS call_date, campaign_group, termination_bucket, count(*) AS call_count
FROM kept
WHERE campaign_group <> 'Other' AND call_day IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
