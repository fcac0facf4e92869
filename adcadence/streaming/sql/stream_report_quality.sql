-- uses: stacked_reports
SELECT feed, loaded_at::DATE AS load_day, count(*) AS row_count,
    count(*) FILTER (has_null) AS null_rows, count(*) FILTER (negative) AS negative_rows,
    count(*) FILTER (excess) AS excess_click_rows,
    count(*) FILTER (has_null OR negative OR excess) AS bad_rows
FROM (
    SELECT *, least(spend, impressions, clicks) < 0 AS negative, clicks > impressions AS excess,
        date IS NULL OR campaign_id IS NULL OR NOT located
            OR spend IS NULL OR impressions IS NULL OR clicks IS NULL
            OR (feed = 'net2_report' AND campaign_name IS NULL) AS has_null
    FROM stacked_reports
)
GROUP BY ALL
