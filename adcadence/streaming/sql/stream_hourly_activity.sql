-- uses: live_events
SELECT source_table, date_trunc('hour', event_at) AS hour_start, count(*) AS events,
    count(DISTINCT user_id) AS users
FROM live_events
GROUP BY ALL
