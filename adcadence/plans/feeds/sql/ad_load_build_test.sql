-- uses: ad_feed_staging, ad_feed_load
WITH loaded AS (SELECT *, NULL::TIMESTAMP AS loaded_at FROM ad_feed_staging),
net1_campaign_updates AS (
    SELECT campaign_id, update_date, campaign_name AS name, loaded_at
    FROM loaded WHERE feed = 'net1_campaign_updates'
), net1_geo_dictionary AS (
    SELECT location_id AS id, country_code, location_name AS name, location_type
    FROM loaded WHERE feed = 'net1_geo_dictionary'
), net1_country_report AS (
    SELECT date, campaign_id, country_id, spend, impressions, clicks, loaded_at
    FROM loaded WHERE feed = 'net1_country_report'
), net1_detailed_report AS (
    SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks, loaded_at
    FROM loaded WHERE feed = 'net1_detailed_report'
), net2_report AS (
    SELECT campaign_id AS id, campaign_name, date, spend, impressions, clicks, loaded_at
    FROM loaded WHERE feed = 'net2_report'
), mart AS (
-- include: ad_mart_build
), checks AS (
-- include: ad_quality_suite
), steps AS (
    SELECT 'load' AS stage, feed AS item, coalesce(sum(loaded_rows), 0)::BIGINT AS row_count,
        count(*) FILTER (status <> 'loaded') AS failures,
        sum(loaded_spend)::DECIMAL(28, 2) AS total_spend
    FROM (VALUES
        ('net1_campaign_updates'), ('net1_geo_dictionary'), ('net1_country_report'),
        ('net1_detailed_report'), ('net2_report')
    ) feeds(feed)
    LEFT JOIN ad_feed_load USING (feed) GROUP BY feed
    UNION ALL
    SELECT 'build', 'mart', count(*), 0, sum(spend)::DECIMAL(28, 2) FROM mart
)
FROM steps
UNION ALL
SELECT 'test', check_name, row_count, checks.failures, NULL
FROM checks JOIN steps ON item = split_part(check_name, '.', 1)
