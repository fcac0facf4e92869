-- uses: user_activity_build, all_events
FROM user_activity_build
JOIN (
    SELECT user_id, CASE WHEN max(received_at) < '2024-05-01' THEN 1
        WHEN max(received_at) < '2024-06-01' THEN 2 ELSE 3 END AS written_by_run
    FROM all_events GROUP BY user_id
) USING (user_id)
