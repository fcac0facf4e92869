-- uses: all_events
WITH visits AS (
    SELECT DISTINCT event_at::DATE AS visited, user_id FROM all_events WHERE user_id IS NOT NULL
)
SELECT day, count(DISTINCT user_id) FILTER (visited = day) AS users_1d,
    count(DISTINCT user_id) FILTER (day - visited < 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT visited AS day FROM visits) JOIN visits ON day - visited BETWEEN 0 AND 27
GROUP BY day
ORDER BY day
