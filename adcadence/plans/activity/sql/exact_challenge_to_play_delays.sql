WITH openings AS (
    SELECT DISTINCT user_id, event_id, instrument, event_happened_at, (
        SELECT epoch_us(min(p.event_happened_at)) - epoch_us(c.event_happened_at)
        FROM song_played p
        WHERE p.user_id = c.user_id AND p.event_happened_at > c.event_happened_at
    ) / 1000 AS delay_ms
    FROM challenge_opened c
    WHERE user_id IS NOT NULL AND event_happened_at IS NOT NULL
)
SELECT instrument, count(*) AS opens, count(delay_ms) AS followed_opens,
    list(delay_ms ORDER BY delay_ms) FILTER (delay_ms IS NOT NULL) AS delays_ms
FROM openings
GROUP BY instrument
ORDER BY instrument
