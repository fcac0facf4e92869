SELECT DISTINCT user_id, event_id, song_name, event_happened_at AS played_at
FROM song_played
WHERE user_id IS NOT NULL AND played_at IS NOT NULL
