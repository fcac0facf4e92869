SELECT user_id, count(DISTINCT event_id) AS challenge_times
FROM challenge_opened
WHERE user_id IS NOT NULL AND instrument = 'guitar'
GROUP BY ALL
