-- uses: csv_fields, ad_feed_quarantine
WITH records AS (
    SELECT file_id, record_no, feed, map_from_entries(list((name, text))) AS field
    FROM csv_fields ANTI JOIN ad_feed_quarantine USING (file_id)
    GROUP BY ALL
)
SELECT file_id, record_no, feed, field['date']::DATE AS date,
    field[if(feed = 'net2_report', 'id', 'campaign_id')]::DECIMAL(38, 0)::BIGINT AS campaign_id,
    field[if(feed = 'net1_campaign_updates', 'name', 'campaign_name')] AS campaign_name,
    field['country_id']::DECIMAL(38, 0)::BIGINT AS country_id,
    field['state_id']::DECIMAL(38, 0)::BIGINT AS state_id,
    field['spend']::DECIMAL(38, 2)::DECIMAL(18, 2) AS spend,
    field['impressions']::DECIMAL(38, 0)::BIGINT AS impressions,
    field['clicks']::DECIMAL(38, 0)::BIGINT AS clicks,
    CASE feed WHEN 'net1_country_report' THEN 'country' WHEN 'net1_detailed_report' THEN 'state' END
        AS report_granularity,
    field['update_date']::DATE AS update_date,
    if(feed = 'net1_geo_dictionary', field['id'], NULL)::DECIMAL(38, 0)::BIGINT AS location_id,
    field['country_code'] AS country_code,
    if(feed = 'net1_geo_dictionary', field['name'], NULL) AS location_name,
    field['location_type'] AS location_type
FROM records
