-- uses: ad_mart_build
SELECT date, ad_network, campaign_id, country_code, coalesce(state_name, 'NO_STATE') AS state_name,
    count(*) AS record_count
FROM ad_mart_build
GROUP BY ALL
HAVING record_count > 1
