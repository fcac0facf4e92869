SELECT 'logins' AS source_table, * RENAME (login_at AS event_at) FROM logins
UNION ALL BY NAME
SELECT 'song_played' AS source_table, * RENAME (event_happened_at AS event_at) FROM song_played
UNION ALL BY NAME
SELECT 'challenge_opened' AS source_table, * RENAME (event_happened_at AS event_at)
FROM challenge_opened
