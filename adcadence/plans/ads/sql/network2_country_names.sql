-- uses: network2_with_geo
WITH countries AS (
    SELECT country_code AS code, min(name) AS name
    FROM net1_geo_dictionary WHERE location_type = 'Country' GROUP BY 1
)
SELECT date, campaign_id, campaign_name, country_code, name AS country_name,
    CASE WHEN coalesce(country_code, '') = '' THEN 'no_code'
        WHEN code IS NULL THEN 'unknown_code' ELSE 'resolved' END AS status,
    spend
FROM network2_with_geo LEFT JOIN countries ON code = nullif(country_code, '')
