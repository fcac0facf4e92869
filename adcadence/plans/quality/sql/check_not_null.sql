-- uses: ad_mart_build
FROM (
    SELECT unnest([
        if(date IS NULL, 'date', NULL), if(ad_network IS NULL, 'ad_network', NULL),
        if(campaign_id IS NULL, 'campaign_id', NULL),
        if(country_code IS NULL, 'country_code', NULL),
        if(spend IS NULL, 'spend', NULL), if(impressions IS NULL, 'impressions', NULL),
        if(clicks IS NULL, 'clicks', NULL)
    ]) AS column_name, date, ad_network, campaign_id, country_code, spend, impressions, clicks
    FROM ad_mart_build
)
WHERE column_name IS NOT NULL
