SELECT id AS campaign_id, * EXCLUDE (id) REPLACE (round(spend, 2)::DECIMAL(18, 2) AS spend)
FROM net2_report
