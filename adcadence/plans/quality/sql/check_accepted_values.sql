-- uses: ad_mart_build
SELECT model, column_name, value, count(*) AS record_count
FROM (
    SELECT 'net1_geo_dictionary', 'location_type', location_type FROM net1_geo_dictionary
    WHERE location_type NOT IN (
        'Country', 'State', 'City', 'District', 'Postal Code', 'Union Territory', 'Province',
        'Region'
    )
    UNION ALL
    SELECT 'mart', 'ad_network', ad_network FROM ad_mart_build
    WHERE ad_network NOT IN ('ad_network_1', 'ad_network_2')
    UNION ALL
    SELECT 'mart', 'geo_granularity', geo_granularity FROM ad_mart_build
    WHERE geo_granularity NOT IN ('country', 'state')
) unexpected(model, column_name, value)
GROUP BY ALL
