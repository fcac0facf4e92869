-- uses: network1_unified, network2_with_geo
SELECT date, ad_network, campaign_id, campaign_name, country_code, country_name, state_name,
    state_type, geo_granularity, spend, impressions, clicks,
    if(impressions > 0, spend::DOUBLE / impressions, 0) AS cpm,
    if(clicks > 0, spend::DOUBLE / clicks, 0) AS cpc,
    if(impressions > 0, 100 * clicks::DOUBLE / impressions, 0) AS ctr
FROM (FROM network1_unified UNION ALL BY NAME FROM network2_with_geo)
