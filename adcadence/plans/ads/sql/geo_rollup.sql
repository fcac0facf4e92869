-- uses: ad_mart_reconciled
WITH levels AS (
    SELECT CASE grouping(country_code, state_id)
            WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level,
        country_code, state_id, if(grouping(state_id) = 0, max(state_name), NULL) AS state_name,
        sum(spend)::DECIMAL(28, 2) AS total_spend, sum(impressions)::BIGINT AS total_impressions,
        sum(clicks)::BIGINT AS total_clicks,
        count(DISTINCT (ad_network, campaign_id)) AS num_campaigns
    FROM ad_mart_reconciled
    GROUP BY ROLLUP (country_code, state_id)
    HAVING count(*) > 0
)
SELECT child.*, 100 * child.total_spend / nullif(parent.total_spend, 0) AS pct_of_parent
FROM levels child
LEFT JOIN levels parent
    ON (child.level = 'country' AND parent.level = 'all')
    OR (child.level = 'state' AND parent.level = 'country'
        AND child.country_code IS NOT DISTINCT FROM parent.country_code)
