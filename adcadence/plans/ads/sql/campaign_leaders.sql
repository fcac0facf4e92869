-- uses: ad_mart_build
WITH entrants AS (
    SELECT campaign_id, campaign_name, ad_network, sum(spend)::DECIMAL(28, 2) AS total_spend,
        sum(clicks)::BIGINT AS total_clicks,
        round(10000 * total_clicks / nullif(sum(impressions), 0)) / 100 AS ctr
    FROM ad_mart_build
    GROUP BY 1, 2, 3
), contests AS (
    SELECT 'Top by Spend' AS category, *, total_spend AS merit FROM entrants
    UNION ALL
    SELECT 'Top by CTR', *, ctr FROM entrants WHERE total_clicks > 50
)
SELECT * EXCLUDE (merit)
FROM contests
WHERE total_spend > 100
QUALIFY row_number() OVER (
    PARTITION BY category ORDER BY merit DESC, campaign_id, campaign_name, ad_network
) <= 5
