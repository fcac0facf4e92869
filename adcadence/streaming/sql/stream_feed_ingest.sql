-- uses: ad_feed_load
WITH files AS (
    SELECT verdict.*, status = 'loaded' AS valid,
        valid AND row_number() OVER (PARTITION BY verdict.feed, content) = 1 AS loaded
    FROM ad_feed_load verdict JOIN feed_files USING (file_id)
)
SELECT feed, count(*) AS files, count(*) FILTER (NOT valid) AS refused_files,
    count(*) FILTER (valid AND NOT loaded) AS repeated_files,
    count(*) FILTER (loaded) AS loaded_files,
    coalesce(sum(loaded_rows) FILTER (loaded), 0)::BIGINT AS loaded_rows,
    (sum(loaded_spend) FILTER (loaded))::DECIMAL(28, 2) AS loaded_spend
FROM files
GROUP BY feed
