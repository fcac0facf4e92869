-- uses: all_events
-- The measures that users are segmented by.
SELECT user_id, count(DISTINCT event_id) FILTER (source_table = 'song_played') AS plays,
    count(DISTINCT event_id) FILTER (source_table = 'challenge_opened') AS challenges,
    count(DISTINCT song_name) AS distinct_songs, count(DISTINCT event_at::DATE) AS active_days
FROM all_events SEMI JOIN logins USING (user_id)
GROUP BY user_id
