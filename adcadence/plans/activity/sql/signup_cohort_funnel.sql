-- uses: user_activity_build
SELECT date_trunc('week', first_login)::DATE AS cohort_week, country, count(*) AS users,
    count(first_played_at) AS players,
    count(*) FILTER (
        first_played_at >= first_login AND first_played_at < first_login + INTERVAL 24 HOUR
    ) AS played_first_day,
    count(*) FILTER (challenge_times > 0) AS guitar_challengers,
    count(first_song_played_after_challenge_at) AS challenge_players,
    coalesce(sum(challenge_times), 0)::BIGINT AS guitar_challenges
FROM user_activity_build
GROUP BY ALL
