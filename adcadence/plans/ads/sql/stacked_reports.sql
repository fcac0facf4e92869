-- uses: stage_country_report, stage_state_report, stage_network2_report
SELECT 'net1_country_report' AS feed, *, country_id IS NOT NULL AS located FROM stage_country_report
UNION ALL BY NAME
SELECT 'net1_detailed_report' AS feed, *, country_id IS NOT NULL AND state_id IS NOT NULL AS located
FROM stage_state_report
UNION ALL BY NAME
SELECT 'net2_report' AS feed, *, true AS located FROM stage_network2_report
