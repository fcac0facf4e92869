-- uses: ad_mart_build
WITH networks AS (
    SELECT ad_network, count(*) AS all_records, sum(spend) AS all_spend FROM ad_mart_build
    GROUP BY 1
)
SELECT ad_network, geo_granularity, count(*) AS num_records,
    sum(spend)::DECIMAL(28, 2) AS total_spend,
    round(10000 * num_records / all_records) / 100 AS pct_records,
    round(1000000 * total_spend / nullif(100 * all_spend, 0)) / 100 AS pct_spend
FROM ad_mart_build JOIN networks USING (ad_network)
GROUP BY ad_network, geo_granularity, all_records, all_spend
