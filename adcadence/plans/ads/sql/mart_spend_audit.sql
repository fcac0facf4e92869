-- uses: ad_mart_reconciled, prefer_detailed_geo, network1_unified
SELECT campaign_id, coalesce(sum(reconciled), 0)::DECIMAL(28, 2) AS reconciled_spend,
    coalesce(sum(kept), 0)::DECIMAL(28, 2) AS kept_spend,
    coalesce(sum(repeated), 0)::DECIMAL(28, 2) AS mart_spend,
    (reconciled_spend - kept_spend)::DECIMAL(28, 2) AS lost_spend,
    (mart_spend - kept_spend)::DECIMAL(28, 2) AS multiplied_spend
FROM (
    SELECT campaign_id, spend AS reconciled FROM ad_mart_reconciled
    WHERE ad_network = 'ad_network_1'
    UNION ALL BY NAME SELECT campaign_id, spend AS kept FROM prefer_detailed_geo
    UNION ALL BY NAME SELECT campaign_id, spend AS repeated FROM network1_unified
)
GROUP BY campaign_id
