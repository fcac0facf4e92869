-- uses: stacked_reports
SELECT feed, date, campaign_id, country_id, state_id, campaign_name, spend, impressions, clicks,
    loaded_at, count(*) OVER same_key AS versions
FROM stacked_reports
WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND located
WINDOW same_key AS (PARTITION BY feed, date, campaign_id, country_id, state_id)
QUALIFY row_number() OVER (
    same_key ORDER BY loaded_at DESC, spend DESC, impressions DESC, clicks DESC, campaign_name DESC
) = 1
