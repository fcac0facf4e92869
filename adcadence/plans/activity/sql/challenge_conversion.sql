-- uses: challenge_attribution
WITH openings AS (
    SELECT challenge_name, count(DISTINCT (user_id, event_id, event_happened_at)) AS opens,
        count(DISTINCT user_id) AS users
    FROM challenge_opened WHERE user_id IS NOT NULL AND event_happened_at IS NOT NULL GROUP BY 1
), outcomes AS (
    SELECT challenge_name AS name, count(*) AS plays, avg(gap_ms) AS mean_gap_ms,
        count(DISTINCT (user_id, challenge_event_id, opened_at)) AS converted
    FROM challenge_attribution GROUP BY 1
)
SELECT openings.*, coalesce(plays, 0) AS attributed_plays,
    coalesce(converted, 0) AS converted_opens,
    100 * converted_opens / opens AS conversion_pct, mean_gap_ms
FROM openings LEFT JOIN outcomes ON name IS NOT DISTINCT FROM challenge_name
