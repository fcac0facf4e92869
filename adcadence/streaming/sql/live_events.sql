-- uses: all_events
SELECT DISTINCT * EXCLUDE (received_at)
FROM all_events
WHERE received_at BETWEEN event_at - INTERVAL 24 HOUR AND event_at + INTERVAL 24 HOUR
