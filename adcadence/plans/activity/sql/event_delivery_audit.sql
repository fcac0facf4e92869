-- uses: all_events
SELECT source_table, received_at::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (copy_number > 1) AS repeat_rows,
    count(*) FILTER (user_id IS NULL OR event_at IS NULL) AS incomplete_rows,
    count(*) FILTER (received_at > event_at + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (received_at < event_at) AS early_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_table, user_id, country, event_at, event_id, song_name, challenge_name,
            instrument
        ORDER BY received_at
    ) AS copy_number
    FROM all_events
)
GROUP BY ALL
