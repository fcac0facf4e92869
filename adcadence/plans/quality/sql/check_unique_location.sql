SELECT id AS location_id, count(id) AS record_count
FROM net1_geo_dictionary
GROUP BY id
HAVING record_count > 1
