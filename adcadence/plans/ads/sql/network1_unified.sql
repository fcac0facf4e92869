-- uses: prefer_detailed_geo
SELECT kept.date, kept.campaign_id, edit.name AS campaign_name,
    kept.country_id, country.country_code, country.name AS country_name,
    kept.state_id, state.name AS state_name, state.location_type AS state_type,
    if(kept.state_id IS NULL, 'country', 'state') AS geo_granularity,
    kept.spend, kept.impressions, kept.clicks, 'ad_network_1' AS ad_network
FROM prefer_detailed_geo kept
LEFT JOIN net1_geo_dictionary country ON country.id = kept.country_id
LEFT JOIN net1_geo_dictionary state ON state.id = kept.state_id
LEFT JOIN net1_campaign_updates edit USING (campaign_id)
