-- uses: stage_state_report, stage_country_report
SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks
FROM (FROM stage_state_report UNION ALL BY NAME FROM stage_country_report)
QUALIFY row_number() OVER (
    PARTITION BY date, campaign_id, country_id
    ORDER BY report_granularity DESC, state_id, spend, impressions, clicks
) = 1
