-- uses: ad_mart_build
SELECT date, ad_network, campaign_id, impressions, clicks
FROM ad_mart_build
WHERE clicks > impressions
