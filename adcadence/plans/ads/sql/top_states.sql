-- uses: ad_mart_build
SELECT country_code, state_name, state_type, count(DISTINCT campaign_id) AS num_campaigns,
    sum(spend)::DECIMAL(28, 2) AS total_spend, sum(clicks)::BIGINT AS total_clicks,
    round(10000 * total_clicks / nullif(sum(impressions), 0)) / 100 AS ctr
FROM ad_mart_build
WHERE state_name IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY total_spend DESC, 1, 2, 3
LIMIT 20
