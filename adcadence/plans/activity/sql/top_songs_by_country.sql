-- uses: first_login, first_and_last_play
WITH songs AS (
    SELECT country, song_name, count(DISTINCT user_id) AS players,
        count(DISTINCT (user_id, event_id, event_happened_at)) AS plays,
        count(DISTINCT user_id) FILTER (song_name = first_song_name) AS first_song_users
    FROM song_played JOIN first_login USING (user_id) JOIN first_and_last_play USING (user_id)
    WHERE song_name IS NOT NULL
    GROUP BY ALL
)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY players DESC, plays DESC, song_name))::INTEGER
        AS song_rank,
    * EXCLUDE (country)
FROM songs
QUALIFY song_rank <= 10
