-- uses: all_events, dimension_before_june
WITH bounds AS (
    SELECT 'song_played' AS source_table, max(last_played_at) AS bound FROM dimension_before_june
    UNION ALL
    SELECT 'challenge_opened', max(first_song_played_after_challenge_at) FROM dimension_before_june
)
SELECT user_id,
    count(*) FILTER (source_table = 'song_played' AND event_at > bound) > 0 AS new_play,
    count(*) FILTER (source_table = 'challenge_opened' AND event_at > bound) > 0 AS new_challenge,
    max(received_at) >= '2024-06-01' AS new_arrival,
    new_arrival AND NOT new_play AND NOT new_challenge AS missed
FROM all_events LEFT JOIN bounds USING (source_table)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING new_play OR new_challenge OR new_arrival
