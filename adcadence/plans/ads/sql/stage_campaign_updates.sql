SELECT campaign_id, update_date, name AS campaign_name, loaded_at
FROM net1_campaign_updates
