WITH daily AS (
    SELECT campaign_id, update_date, max(name) AS name
    FROM net1_campaign_updates
    WHERE campaign_id IS NOT NULL AND update_date IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM daily
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY campaign_id ORDER BY update_date)
)
SELECT campaign_id, update_date AS valid_from, lead(update_date) OVER history AS valid_to,
    name AS campaign_name, (row_number() OVER history)::INTEGER AS version
FROM changes
WINDOW history AS (PARTITION BY campaign_id ORDER BY update_date)
