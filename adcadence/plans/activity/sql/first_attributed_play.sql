-- uses: challenge_attribution
SELECT user_id, song_name AS first_challenge_song, challenge_name AS first_challenge,
    played_at AS first_song_played_after_challenge_at
FROM challenge_attribution
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY played_at, play_event_id) = 1
