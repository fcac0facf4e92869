-- uses: user_pairs
SELECT *, played_at <= opened_at + INTERVAL 2 SECOND AS within_exact_2s
FROM user_pairs
WHERE opened_at < played_at AND gap_ms <= 2000
