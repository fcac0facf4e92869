-- uses: ad_mart_build
SELECT country_code, country_name, sum(spend)::DECIMAL(28, 2) AS total_spend,
    sum(clicks)::BIGINT AS total_clicks, total_spend / total_clicks AS blended_cpc
FROM ad_mart_build
WHERE clicks > 0
GROUP BY 1, 2
ORDER BY total_spend DESC, 1, 2
LIMIT 10
