-- uses: user_activity_build, user_activity_original
SELECT now.user_id, count(was.user_id) AS original_rows,
    original_rows > 0 AND bool_or(was.country IS DISTINCT FROM now.country) AS country_differs,
    original_rows > 0
        AND bool_or(was.first_challenge_song IS DISTINCT FROM now.first_challenge_song)
        AS song_differs,
    original_rows > 0 AND bool_or(was.first_challenge IS DISTINCT FROM now.first_challenge)
        AS challenge_differs,
    original_rows > 0 AND bool_or(
        was.first_song_played_after_challenge_at
            IS DISTINCT FROM now.first_song_played_after_challenge_at
    ) AS time_differs
FROM user_activity_build now LEFT JOIN user_activity_original was ON was.user_id = now.user_id
GROUP BY now.user_id
HAVING original_rows <> 1 OR country_differs OR song_differs OR challenge_differs OR time_differs
