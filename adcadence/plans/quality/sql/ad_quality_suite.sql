-- uses: stage_geo_dictionary, stage_country_report, stage_state_report, stage_network2_report
-- uses: ad_mart_build, check_unique_location, check_accepted_values, check_non_negative
-- uses: check_clicks_within_impressions, check_geo_resolved, check_country_extracted, check_grain
WITH null_counts AS (
    SELECT 'net1_campaign_updates' AS model, count(*) - count(campaign_id) AS campaign_id
    FROM net1_campaign_updates
    UNION ALL BY NAME
    SELECT 'net1_geo_dictionary' AS model,
        count() - count(COLUMNS(['location_id', 'country_code'])) AS '\0'
    FROM stage_geo_dictionary
    UNION ALL BY NAME
    SELECT 'net1_country_report' AS model, count() - count(COLUMNS(* EXCLUDE (loaded_at))) AS '\0'
    FROM net1_country_report
    UNION ALL BY NAME
    SELECT 'net1_detailed_report' AS model, count() - count(COLUMNS(* EXCLUDE (loaded_at))) AS '\0'
    FROM net1_detailed_report
    UNION ALL BY NAME
    SELECT 'net2_report' AS model, count() - count(COLUMNS(* EXCLUDE (loaded_at))) AS '\0'
    FROM stage_network2_report
    UNION ALL BY NAME
    SELECT 'mart' AS model, count() - count(COLUMNS([
        'date', 'ad_network', 'campaign_id', 'country_code', 'spend', 'impressions', 'clicks'
    ])) AS '\0'
    FROM ad_mart_build
), results(check_name, failures) AS (
    SELECT model || '.not_null.' || name, value
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)))
    UNION ALL
    SELECT model || '.accepted_values.' || column_name, count(record_count)
    FROM (
        VALUES ('net1_geo_dictionary', 'location_type'), ('mart', 'ad_network'),
            ('mart', 'geo_granularity')
    ) declared(model, column_name)
    LEFT JOIN check_accepted_values USING (model, column_name) GROUP BY 1
    UNION ALL SELECT 'net1_geo_dictionary.unique.location_id', count(*) FROM check_unique_location
    UNION ALL SELECT 'mart.non_negative', count(*) FROM check_non_negative
    UNION ALL SELECT 'mart.clicks_within_impressions', count(*) FROM check_clicks_within_impressions
    UNION ALL SELECT 'mart.geo_resolved', count(*) FROM check_geo_resolved
    UNION ALL SELECT 'mart.country_extracted', count(*) FROM check_country_extracted
    UNION ALL SELECT 'mart.grain', count(*) FROM check_grain
)
SELECT *, failures = 0 AS passed FROM results
