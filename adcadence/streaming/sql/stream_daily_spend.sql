-- uses: ad_reports_current
SELECT date, if(feed = 'net2_report', 'ad_network_2', 'ad_network_1') AS ad_network,
    sum(spend)::DECIMAL(28, 2) AS daily_spend, sum(impressions)::BIGINT AS daily_impressions,
    sum(clicks)::BIGINT AS daily_clicks,
    100 * daily_clicks / nullif(daily_impressions, 0) AS daily_ctr
FROM ad_reports_current
WHERE feed <> 'net1_detailed_report'
GROUP BY 1, 2
