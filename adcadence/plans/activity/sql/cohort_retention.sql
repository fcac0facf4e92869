WITH members AS (
    SELECT user_id, date_trunc('week', min(login_at))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM logins WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_week, ((event_happened_at::DATE - cohort_week) // 7)::INTEGER AS week_number,
    count(DISTINCT user_id) AS active_users, cohort_size,
    100 * active_users / cohort_size AS retention_pct
FROM members JOIN song_played USING (user_id)
WHERE event_happened_at >= cohort_week
GROUP BY cohort_week, week_number, cohort_size
