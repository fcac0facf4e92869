SELECT user_id,
    first(song_name ORDER BY event_happened_at, event_id, song_name) AS first_song_name,
    min(event_happened_at) AS first_played_at, max(event_happened_at) AS last_played_at,
    first(song_name ORDER BY event_happened_at DESC, event_id DESC, song_name DESC)
        AS last_played_song_name
FROM song_played
WHERE user_id IS NOT NULL
GROUP BY user_id
