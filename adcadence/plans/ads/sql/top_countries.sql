-- uses: ad_mart_build
SELECT country_code, max(country_name) AS country_name,
    count(DISTINCT campaign_id) AS num_campaigns, sum(spend)::DECIMAL(28, 2) AS total_spend,
    sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
    round(100 * total_spend / nullif(total_clicks, 0)) / 100 AS cpc,
    round(10000 * total_clicks / nullif(total_impressions, 0)) / 100 AS ctr
FROM ad_mart_build
GROUP BY country_code
ORDER BY total_spend DESC, country_code
LIMIT 10
