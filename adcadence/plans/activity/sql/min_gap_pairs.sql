-- uses: user_pairs
FROM (FROM user_pairs WHERE gap_ms BETWEEN 1 AND 2000) near
WHERE play_event_id IS NOT NULL AND challenge_event_id IS NOT NULL AND NOT EXISTS (
    FROM song_played p JOIN challenge_opened c USING (user_id)
    WHERE p.user_id = near.user_id
        AND p.event_id = play_event_id AND c.event_id = challenge_event_id
        AND gap_ms > floor(epoch_us(p.event_happened_at) * 0.001)
            - floor(epoch_us(c.event_happened_at) * 0.001)
)
