-- uses: stacked_reports
WITH reported AS (
    SELECT DISTINCT feed, campaign_id, date FROM stacked_reports
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL
), gaps AS (
    SELECT feed, campaign_id, date + 1 AS gap_start,
        lead(date) OVER (PARTITION BY feed, campaign_id ORDER BY date) - 1 AS gap_end
    FROM reported
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS missing_days,
    (gap_end - gap_start + 1 - (
        SELECT count(*) FROM (SELECT DISTINCT feed, date FROM reported) open_days
        WHERE open_days.feed = gaps.feed AND date BETWEEN gap_start AND gap_end
    ))::INTEGER AS outage_days
FROM gaps
WHERE gap_start <= gap_end
