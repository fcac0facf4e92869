-- uses: stacked_reports
WITH loads AS (
    SELECT feed, (date, campaign_id, country_id, state_id)::VARCHAR AS figure, loaded_at, spend,
        (spend, impressions, clicks)::VARCHAR AS metrics
    FROM stacked_reports
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND located
    QUALIFY row_number() OVER (
        PARTITION BY feed, figure, loaded_at ORDER BY spend DESC, impressions DESC, clicks DESC) = 1
),
changes AS (
    FROM loads
    QUALIFY metrics IS DISTINCT FROM lag(metrics) OVER (PARTITION BY feed, figure ORDER BY loaded_at)
),
histories AS (
    SELECT feed, (max(loaded_at)::DATE - min(loaded_at)::DATE)::INTEGER AS days_to_settle,
        coalesce(first(spend ORDER BY loaded_at DESC), 0)
            - coalesce(first(spend ORDER BY loaded_at), 0) AS move
    FROM changes
    GROUP BY feed, figure
)
SELECT feed, days_to_settle, count(*) AS figures, count(*) FILTER (move <> 0) AS changed_figures,
    sum(move)::DECIMAL(28, 2) AS net_spend_change,
    sum(abs(move))::DECIMAL(28, 2) AS gross_spend_change,
    100 * sum(figures) OVER (PARTITION BY feed ORDER BY days_to_settle)
        / sum(figures) OVER (PARTITION BY feed) AS settled_pct
FROM histories
GROUP BY 1, 2
