-- uses: ad_mart_build
SELECT date, ad_network, sum(spend)::DECIMAL(28, 2) AS daily_spend,
    sum(impressions)::BIGINT AS daily_impressions, sum(clicks)::BIGINT AS daily_clicks,
    round(10000 * daily_clicks / nullif(daily_impressions, 0)) / 100 AS daily_ctr
FROM ad_mart_build
GROUP BY 1, 2
ORDER BY 1 DESC, 2
LIMIT 30
