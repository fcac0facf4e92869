-- uses: network2_with_geo
SELECT date, ad_network, campaign_id, campaign_name, country_code
FROM network2_with_geo
WHERE campaign_name IS NULL
