SELECT 'user' AS kind, user_id, NULL AS song_name, count(*) AS plays FROM song_played GROUP BY ALL
UNION ALL
SELECT 'song', NULL, song_name, count(*) FROM song_played GROUP BY ALL
