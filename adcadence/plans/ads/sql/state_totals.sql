-- uses: ad_reports_current
SELECT date, campaign_id, country_id, count(*) AS states, sum(spend) AS spend,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM ad_reports_current
WHERE feed = 'net1_detailed_report'
GROUP BY ALL
