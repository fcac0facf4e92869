-- uses: all_events
WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', event_at)::DATE AS month FROM all_events
)
SELECT user_id, month,
    min(event_at) FILTER (source_table = 'logins') AS first_login,
    min(event_at) FILTER (source_table = 'song_played') AS first_played_at,
    max(event_at) FILTER (source_table = 'song_played') AS last_played_at,
    first(song_name ORDER BY event_at DESC, event_id DESC, song_name DESC)
        FILTER (source_table = 'song_played') AS last_played_song_name,
    count(DISTINCT event_id) FILTER (instrument = 'guitar') AS challenge_times,
    count(DISTINCT song_name) AS distinct_songs
FROM months JOIN all_events USING (user_id)
WHERE event_at < month + INTERVAL 1 MONTH
GROUP BY ALL
