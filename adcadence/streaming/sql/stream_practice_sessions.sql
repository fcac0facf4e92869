-- uses: live_events
WITH practice AS (
    SELECT DISTINCT source_table, user_id, event_id, event_at
    FROM live_events WHERE source_table <> 'logins' AND user_id IS NOT NULL
), paused AS (
    SELECT *, event_at > lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at)
        + INTERVAL 30 MINUTE
        AS after_pause
    FROM practice
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_at) AS session
    FROM paused
)
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end,
    count(*) FILTER (source_table = 'song_played') AS plays,
    count(*) FILTER (source_table = 'challenge_opened') AS challenges
FROM numbered
GROUP BY user_id, session
