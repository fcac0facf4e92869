SELECT date, campaign_id, country_id, NULL::BIGINT AS state_id,
    round(spend, 2)::DECIMAL(18, 2) AS spend, impressions, clicks, loaded_at,
    'country' AS report_granularity
FROM net1_country_report
