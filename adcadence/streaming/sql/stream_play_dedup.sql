SELECT DISTINCT event_id, user_id, song_name, event_happened_at FROM song_played
