-- uses: min_gap_pairs
SELECT user_id, min(song_name) AS first_challenge_song, min(challenge_name) AS first_challenge,
    min(played_at) AS first_song_played_after_challenge_at
FROM min_gap_pairs
GROUP BY ALL
