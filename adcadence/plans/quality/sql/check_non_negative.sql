-- uses: ad_mart_build
SELECT date, ad_network, campaign_id, spend, impressions, clicks
FROM ad_mart_build
WHERE least(spend, impressions, clicks) < 0
