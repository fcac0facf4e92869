-- uses: ad_reports_current
-- The rows that the click rate model learns from and scores.
SELECT date, campaign_id, country_id, impressions, clicks
FROM ad_reports_current
WHERE feed = 'net1_country_report' AND impressions > 0 AND clicks BETWEEN 0 AND impressions
