-- uses: network1_unified
SELECT date, ad_network, campaign_id, country_code, country_name
FROM network1_unified
WHERE country_code IS NULL OR country_name IS NULL
