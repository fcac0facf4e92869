-- uses: stage_network2_report
SELECT date, campaign_id, campaign_name,
    regexp_extract(campaign_name, '_([A-Z]{2})_', 1) AS country_code,
    NULL::VARCHAR AS state_name, NULL::VARCHAR AS state_type, 'country' AS geo_granularity,
    spend, impressions, clicks, 'ad_network_2' AS ad_network
FROM stage_network2_report
