-- uses: ad_reports_current, state_totals, campaign_name_periods
WITH remainders AS (
    SELECT date, campaign_id, country_id, s.states,
        (c.spend - coalesce(s.spend, 0))::DECIMAL(18, 2) AS spend,
        c.impressions - coalesce(s.impressions, 0) AS impressions,
        c.clicks - coalesce(s.clicks, 0) AS clicks
    FROM ad_reports_current c LEFT JOIN state_totals s USING (date, campaign_id, country_id)
    WHERE feed = 'net1_country_report'
), figures AS (
    SELECT date, campaign_id, country_id, state_id, spend, impressions, clicks
    FROM ad_reports_current WHERE feed = 'net1_detailed_report'
    UNION ALL BY NAME
    SELECT * EXCLUDE (states) FROM remainders
    WHERE states IS NULL OR spend <> 0 OR impressions <> 0 OR clicks <> 0
), places AS (
    FROM net1_geo_dictionary
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY country_code, name, location_type) = 1
), both_networks AS (
    SELECT f.*, 'ad_network_1' AS ad_network,
        coalesce(covering.campaign_name, earliest.campaign_name) AS campaign_name,
        country.country_code, country.name AS country_name,
        state.name AS state_name, state.location_type AS state_type
    FROM figures f
    ASOF LEFT JOIN campaign_name_periods covering
        ON covering.campaign_id = f.campaign_id AND f.date >= covering.valid_from
    LEFT JOIN campaign_name_periods earliest
        ON earliest.campaign_id = f.campaign_id AND earliest.version = 1
    LEFT JOIN places country ON country.id = f.country_id
    LEFT JOIN places state ON state.id = f.state_id
    UNION ALL BY NAME
    SELECT date, campaign_id, campaign_name, spend, impressions, clicks,
        'ad_network_2' AS ad_network,
        nullif(regexp_extract(campaign_name, '_([A-Z]{2})_', 1), '') AS country_code
    FROM ad_reports_current WHERE feed = 'net2_report'
)
SELECT date, ad_network, campaign_id, campaign_name, country_code, country_name, state_name,
    state_type, if(state_id IS NULL, 'country', 'state') AS geo_granularity,
    spend, impressions, clicks,
    if(impressions > 0, 1000 * spend::DOUBLE / impressions, 0) AS cpm,
    if(clicks > 0, spend::DOUBLE / clicks, 0) AS cpc,
    if(impressions > 0, 100 * clicks::DOUBLE / impressions, 0) AS ctr,
    country_id, state_id
FROM both_networks
