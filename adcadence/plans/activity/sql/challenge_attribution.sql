-- uses: challenge_play_pairs
SELECT * EXCLUDE (within_exact_2s)
FROM challenge_play_pairs
QUALIFY row_number() OVER (
    PARTITION BY user_id, play_event_id
    ORDER BY opened_at DESC, challenge_event_id DESC, challenge_name DESC, played_at, song_name
) = 1
