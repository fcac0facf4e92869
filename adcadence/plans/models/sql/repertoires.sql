-- uses: distinct_timed_plays
-- What each user had played when songs were recommended, and what they played afterwards.
SELECT user_id, list(DISTINCT song_name) FILTER (played_at < '2024-06-01') AS history,
    coalesce(list(DISTINCT song_name) FILTER (played_at >= '2024-06-01'), []) AS later
FROM distinct_timed_plays
WHERE song_name IS NOT NULL
GROUP BY user_id
HAVING history IS NOT NULL
