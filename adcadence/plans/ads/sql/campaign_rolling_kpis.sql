-- uses: campaign_days
SELECT ad_network, campaign_id, today.date, today.spend AS daily_spend,
    (sum(past.spend) FILTER (today.date - past.date < 7))::DECIMAL(28, 2) AS spend_7d,
    (sum(past.impressions) FILTER (today.date - past.date < 7))::BIGINT AS impressions_7d,
    (sum(past.clicks) FILTER (today.date - past.date < 7))::BIGINT AS clicks_7d,
    spend_7d / nullif(clicks_7d, 0) AS cpc_7d,
    100 * clicks_7d / nullif(impressions_7d, 0) AS ctr_7d,
    coalesce(sum(past.spend) FILTER (today.date - past.date BETWEEN 7 AND 13), 0)::DECIMAL(28, 2)
        AS previous_spend_7d,
    sum(past.spend)::DECIMAL(28, 2) AS spend_to_date
FROM campaign_days today JOIN campaign_days past USING (ad_network, campaign_id)
WHERE past.date <= today.date
GROUP BY 1, 2, 3, 4
