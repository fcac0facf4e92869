-- uses: first_login
-- The users that the return model scores, and what became of them.
SELECT user_id, signup.first_login, EXISTS (
    FROM song_played play
    WHERE play.user_id = signup.user_id
        AND event_happened_at >= signup.first_login + INTERVAL 7 DAY
        AND event_happened_at < signup.first_login + INTERVAL 28 DAY
) AS came_back
FROM first_login signup
WHERE signup.first_login >= '2024-04-01' AND signup.first_login < '2024-06-03'
