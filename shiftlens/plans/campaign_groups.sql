-- Campaign group and call count of every distinct campaign name, NULL included.
SELECT campaign_name,
    CASE
        WHEN lower(campaign_name) LIKE '%lead_tracking%' THEN 'Lead_Tracking'
        WHEN lower(campaign_name) LIKE '%multi_channel%' THEN 'All_Channels'
        WHEN lower(campaign_name) LIKE 'funnel%' THEN 'Funnel_Accounts'
        WHEN campaign_name IN ('Afternoon_Batch', 'Morning_Batch', 'Noon_Batch') THEN 'Batch_Campaigns'
        WHEN lower(campaign_name) LIKE '%manual%' THEN 'Manual_Outreach'
        ELSE 'Other'
    END AS campaign_group,
    count(*) AS calls
FROM call_results
GROUP BY 1, 2
ORDER BY 1
