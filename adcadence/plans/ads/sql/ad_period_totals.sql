-- uses: ad_mart_reconciled
SELECT period, date_trunc(period, date)::DATE AS period_start, ad_network, country_code,
    count(DISTINCT date) AS active_days, count(DISTINCT campaign_id) AS num_campaigns,
    sum(spend)::DECIMAL(28, 2) AS total_spend, sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks,
    1000 * total_spend / nullif(total_impressions, 0) AS cpm,
    total_spend / nullif(total_clicks, 0) AS cpc,
    100 * total_clicks / nullif(total_impressions, 0) AS ctr
FROM (SELECT unnest(['week', 'month']) AS period, * FROM ad_mart_reconciled)
GROUP BY 1, 2, 3, 4
