-- uses: ad_reports_current
SELECT if(feed = 'net2_report', 'ad_network_2', 'ad_network_1') AS ad_network, campaign_id, date,
    coalesce(sum(spend), 0)::DECIMAL(28, 2) AS spend, coalesce(sum(impressions), 0) AS impressions,
    coalesce(sum(clicks), 0) AS clicks
FROM ad_reports_current
WHERE feed <> 'net1_detailed_report'
GROUP BY ALL
