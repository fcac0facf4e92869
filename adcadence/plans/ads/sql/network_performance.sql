-- uses: ad_mart_build
SELECT ad_network, count(DISTINCT campaign_id) AS num_campaigns,
    count(DISTINCT country_code) AS num_countries, sum(spend)::DECIMAL(28, 2) AS total_spend,
    sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
    round(100 * total_spend / nullif(total_clicks, 0)) / 100 AS blended_cpc,
    round(10000 * total_clicks / nullif(total_impressions, 0)) / 100 AS blended_ctr
FROM ad_mart_build
GROUP BY ad_network
