-- uses: ad_reports_current, state_totals
SELECT date, campaign_id, country_id, coalesce(s.states, 0) AS states,
    coalesce(c.spend, 0)::DECIMAL(28, 2) AS country_spend,
    coalesce(s.spend, 0)::DECIMAL(28, 2) AS state_spend,
    (country_spend - state_spend)::DECIMAL(28, 2) AS spend_gap,
    coalesce(c.impressions, 0) - coalesce(s.impressions, 0) AS impressions_gap,
    coalesce(c.clicks, 0) - coalesce(s.clicks, 0) AS clicks_gap,
    CASE WHEN s.states IS NULL THEN 'country_only'
        WHEN c.feed IS NULL THEN 'states_only'
        WHEN least(spend_gap, impressions_gap, clicks_gap) < 0 THEN 'states_exceed'
        WHEN greatest(spend_gap, impressions_gap, clicks_gap) > 0 THEN 'states_short'
        ELSE 'equal' END AS status
FROM (FROM ad_reports_current WHERE feed = 'net1_country_report') c
FULL JOIN state_totals s USING (date, campaign_id, country_id)
