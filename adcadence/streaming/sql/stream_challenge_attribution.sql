-- uses: live_events
SELECT user_id, p.event_id AS play_event_id, p.song_name, p.event_at AS played_at,
    c.event_id AS challenge_event_id, c.challenge_name, c.event_at AS opened_at,
    (floor(epoch_us(played_at) * 0.001) - floor(epoch_us(opened_at) * 0.001))::BIGINT AS gap_ms
FROM live_events p JOIN live_events c USING (user_id)
WHERE p.source_table = 'song_played' AND c.source_table = 'challenge_opened'
    AND opened_at < played_at AND gap_ms <= 2000
QUALIFY row_number() OVER (
    PARTITION BY user_id, play_event_id, p.song_name, played_at
    ORDER BY opened_at DESC, challenge_event_id DESC, c.challenge_name DESC
) = 1
