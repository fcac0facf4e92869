-- uses: user_activity_build, all_events
SELECT user_id, 'missing_country' AS rule FROM user_activity_build WHERE country IS NULL
UNION
SELECT user_id, 'missing_first_login' FROM user_activity_build WHERE first_login IS NULL
UNION
SELECT user_id, 'play_before_login' FROM user_activity_build WHERE first_played_at < first_login
UNION
SELECT user_id, 'unnamed_first_song' FROM user_activity_build
WHERE first_played_at IS NOT NULL AND first_song_name IS NULL
UNION
SELECT user_id, 'no_login' FROM all_events ANTI JOIN logins USING (user_id)
WHERE user_id IS NOT NULL
