-- uses: stacked_reports
WITH feeds(feed) AS (
    VALUES ('net1_campaign_updates'), ('net1_country_report'), ('net1_detailed_report'),
        ('net2_report')
), loads AS (
    SELECT feed, date, loaded_at FROM stacked_reports
    UNION ALL
    SELECT 'net1_campaign_updates', update_date, loaded_at FROM net1_campaign_updates
)
SELECT feed, max(date) AS latest_date, (DATE '2024-07-01' - latest_date)::INTEGER AS age_days,
    age_days IS NULL OR age_days > 1 AS stale, max(loaded_at) AS last_loaded_at,
    count(loaded_at) AS row_count, count(*) FILTER (loaded_at::DATE - date > 1) AS late_rows,
    max(loaded_at::DATE - date)::INTEGER AS max_delay_days
FROM feeds LEFT JOIN loads USING (feed)
GROUP BY feed
