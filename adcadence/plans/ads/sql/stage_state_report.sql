SELECT * REPLACE (round(spend, 2)::DECIMAL(18, 2) AS spend), 'state' AS report_granularity
FROM net1_detailed_report
