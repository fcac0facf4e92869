-- Every play with every challenge of its user: the brute force that the jobs must agree with.
WITH plays AS (
    SELECT *, floor(epoch_us(event_happened_at) * 0.001)::BIGINT AS millis FROM song_played
), challenges AS (
    SELECT *, floor(epoch_us(event_happened_at) * 0.001)::BIGINT AS millis FROM challenge_opened
)
SELECT user_id, p.event_id AS play_event_id, song_name, p.event_happened_at AS played_at,
    c.event_id AS challenge_event_id, challenge_name, c.event_happened_at AS opened_at,
    p.millis - c.millis AS gap_ms
FROM plays p JOIN challenges c USING (user_id)
