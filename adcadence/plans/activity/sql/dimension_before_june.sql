-- The dimension over the rows received before the first build.
WITH logins AS (FROM main.logins WHERE received_at < '2024-06-01'),
    song_played AS (FROM main.song_played WHERE received_at < '2024-06-01'),
    challenge_opened AS (FROM main.challenge_opened WHERE received_at < '2024-06-01')
FROM (
-- include: user_activity_build
)
