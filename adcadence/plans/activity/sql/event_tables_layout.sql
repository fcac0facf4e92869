-- uses: all_events
SELECT source_table, event_at::DATE AS event_day, count(*) AS row_count,
    count(DISTINCT user_id) AS users, min(event_at) AS first_at, max(event_at) AS last_at
FROM all_events
GROUP BY ALL
