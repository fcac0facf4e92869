-- uses: ad_mart_reconciled, first_login, first_and_last_play
SELECT date_trunc('week', date)::DATE AS week_start,
    nullif(
        translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''
    ) AS country_code,
    coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend,
    coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
    count(user_id) AS signups, count(first_played_at) AS players,
    total_spend / nullif(signups, 0) AS cost_per_signup,
    total_spend / nullif(players, 0) AS cost_per_player
FROM (
    SELECT date, country_code AS code, spend, clicks FROM ad_mart_reconciled
    UNION ALL BY NAME
    SELECT signup.first_login::DATE AS date, country AS code, user_id, first_played_at
    FROM first_login signup LEFT JOIN first_and_last_play USING (user_id)
)
WHERE date IS NOT NULL
GROUP BY 1, 2
