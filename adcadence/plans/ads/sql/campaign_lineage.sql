-- uses: ad_reports_current
WITH RECURSIVE namesakes AS (
    SELECT campaign_id, min(campaign_id) OVER (PARTITION BY name) AS lowest
    FROM net1_campaign_updates WHERE name <> ''
    QUALIFY lowest < campaign_id
), links(here, there) AS (
    SELECT campaign_id, lowest FROM namesakes UNION SELECT lowest, campaign_id FROM namesakes
), campaigns AS (
    SELECT campaign_id FROM net1_campaign_updates UNION SELECT campaign_id FROM net1_country_report
), reached(campaign_id, root) AS (
    SELECT campaign_id, campaign_id FROM campaigns ANTI JOIN namesakes USING (campaign_id)
    WHERE campaign_id IS NOT NULL
    UNION
    SELECT there, root FROM reached JOIN links ON here = campaign_id WHERE there > root
), members AS (
    SELECT campaign_id, min(root) AS family_id, coalesce((
        SELECT sum(spend) FROM ad_reports_current report
        WHERE feed = 'net1_country_report' AND report.campaign_id = reached.campaign_id
    ), 0)::DECIMAL(28, 2) AS campaign_spend
    FROM reached GROUP BY campaign_id
)
SELECT campaign_id, family_id, count(*) OVER family AS family_size, campaign_spend,
    (sum(campaign_spend) OVER family)::DECIMAL(28, 2) AS family_spend
FROM members
WINDOW family AS (PARTITION BY family_id)
