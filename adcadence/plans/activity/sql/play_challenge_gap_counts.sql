-- uses: all_events, user_pairs
WITH players AS (
    SELECT user_id, count(*) FILTER (source_table = 'song_played') AS plays,
        count(*) FILTER (source_table = 'challenge_opened') AS challenges
    FROM all_events WHERE user_id IS NOT NULL AND event_at IS NOT NULL GROUP BY 1 HAVING plays > 0
)
SELECT user_id, plays, challenges, count(*) FILTER (gap_ms <= 0) AS pairs_not_before,
    count(*) FILTER (gap_ms BETWEEN 1 AND 2000) AS pairs_2s,
    count(*) FILTER (gap_ms BETWEEN 2001 AND 10000) AS pairs_10s,
    count(*) FILTER (gap_ms BETWEEN 10001 AND 60000) AS pairs_60s,
    count(*) FILTER (gap_ms > 60000) AS pairs_older,
    min(gap_ms) FILTER (gap_ms > 0) AS nearest_gap_ms
FROM players LEFT JOIN user_pairs USING (user_id)
GROUP BY ALL
