-- uses: csv_records
-- The files whose header holds exactly their feed's columns.
SELECT file_id, fields AS header
FROM csv_records
JOIN (VALUES
    ('net1_campaign_updates', ['campaign_id', 'update_date', 'name']),
    ('net1_geo_dictionary', ['id', 'country_code', 'name', 'location_type']),
    ('net1_country_report',
        ['date', 'campaign_id', 'country_id', 'spend', 'impressions', 'clicks']),
    ('net1_detailed_report',
        ['date', 'campaign_id', 'country_id', 'state_id', 'spend', 'impressions', 'clicks']),
    ('net2_report', ['id', 'campaign_name', 'date', 'spend', 'impressions', 'clicks'])
) declared(feed, names) USING (feed)
WHERE record_no = 0 AND well_quoted AND list_sort(fields) = list_sort(names)
