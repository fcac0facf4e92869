-- uses: distinct_timed_plays
-- Every play of a named song, with the song that its user moved to it from, if any.
SELECT song_name, CASE WHEN played_at <= lag(played_at) OVER history + INTERVAL 30 MINUTE
    THEN nullif(lag(song_name) OVER history, song_name) END AS moved_from
FROM distinct_timed_plays
WHERE song_name IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY played_at, event_id, song_name)
