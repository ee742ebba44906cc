-- Campaign names that match no campaign group rule, NULL included, with call counts.
SELECT campaign_name, count(*) AS calls
FROM call_results
WHERE campaign_name IS NULL OR NOT (
       lower(campaign_name) LIKE '%lead_tracking%'
    OR lower(campaign_name) LIKE '%multi_channel%'
    OR lower(campaign_name) LIKE 'funnel%'
    OR campaign_name IN ('Afternoon_Batch', 'Morning_Batch', 'Noon_Batch')
    OR lower(campaign_name) LIKE '%manual%')
GROUP BY 1
ORDER BY 1
