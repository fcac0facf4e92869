SELECT id AS location_id, country_code, name AS location_name, location_type
FROM net1_geo_dictionary
