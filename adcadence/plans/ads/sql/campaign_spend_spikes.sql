-- uses: campaign_days
SELECT ad_network, campaign_id, today.date, today.spend AS daily_spend,
    count(*)::INTEGER AS baseline_days, median((100 * past.spend)::BIGINT) / 100 AS median_spend,
    daily_spend / median_spend AS spike_ratio
FROM campaign_days today JOIN campaign_days past USING (ad_network, campaign_id)
WHERE today.date - past.date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4
HAVING baseline_days >= 7 AND median_spend > 0
    AND 100 * daily_spend > 3 * median((100 * past.spend)::BIGINT)
