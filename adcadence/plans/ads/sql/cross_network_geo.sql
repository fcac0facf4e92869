-- uses: ad_mart_build
WITH markets AS (
    SELECT country_code, ad_network, sum(spend)::DECIMAL(28, 2) AS spend,
        round(10000 * sum(clicks) / nullif(sum(impressions), 0)) / 100 AS rate
    FROM ad_mart_build
    GROUP BY 1, 2
    HAVING count(spend) > 0
)
SELECT one.country_code, one.spend AS network_1_spend, two.spend AS network_2_spend,
    one.rate AS network_1_ctr, two.rate AS network_2_ctr
FROM markets one JOIN markets two ON one.country_code IS NOT DISTINCT FROM two.country_code
WHERE one.ad_network = 'ad_network_1' AND two.ad_network = 'ad_network_2'
