-- uses: ad_feed_quarantine, ad_feed_staging
SELECT file_id, feed, coalesce(reason, 'loaded') AS status, coalesce(records, 0) AS loaded_rows,
    spend::DECIMAL(28, 2) AS loaded_spend
FROM feed_files
LEFT JOIN (
    SELECT file_id, first(reason ORDER BY reason = 'bad_value') AS reason FROM ad_feed_quarantine
    GROUP BY 1
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS records, sum(spend) AS spend FROM ad_feed_staging GROUP BY 1
) USING (file_id)
