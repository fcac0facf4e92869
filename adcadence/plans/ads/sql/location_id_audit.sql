-- uses: ad_reports_current
WITH places AS (
    FROM net1_geo_dictionary
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY country_code, name, location_type) = 1
)
SELECT country_id, state_id, count(*) AS report_rows, sum(spend)::DECIMAL(28, 2) AS total_spend,
    max(date) AS last_date,
    CASE WHEN country.id IS NULL THEN 'unknown_country'
        WHEN country.location_type IS DISTINCT FROM 'Country' THEN 'not_a_country'
        WHEN state_id IS NOT NULL AND state.id IS NULL THEN 'unknown_state'
        WHEN state.country_code <> country.country_code THEN 'foreign_state' END AS problem
FROM ad_reports_current
LEFT JOIN places country ON country.id = country_id
LEFT JOIN places state ON state.id = state_id
WHERE feed <> 'net2_report' AND problem IS NOT NULL
GROUP BY ALL
