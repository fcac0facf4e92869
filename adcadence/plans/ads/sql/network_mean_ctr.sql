-- uses: ad_mart_build
SELECT ad_network, sum(spend)::DECIMAL(28, 2) AS total_spend,
    sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
    avg(ctr) AS avg_ctr
FROM ad_mart_build
GROUP BY ALL
