-- uses: ad_reports_current, ad_feed_staging
SELECT feed, date, campaign_id, country_id, state_id, campaign_name, spend, impressions, clicks,
    file_id AS source_file_id
FROM (
    FROM ad_reports_current
    UNION ALL BY NAME
    SELECT record.*, delivered_at FROM ad_feed_staging record JOIN feed_files USING (file_id)
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND CASE record.feed
        WHEN 'net2_report' THEN true
        WHEN 'net1_country_report' THEN country_id IS NOT NULL
        WHEN 'net1_detailed_report' THEN country_id IS NOT NULL AND state_id IS NOT NULL
    END
)
QUALIFY row_number() OVER (
    PARTITION BY feed, date, campaign_id, country_id, state_id
    ORDER BY delivered_at DESC, file_id DESC, record_no DESC
) = 1
