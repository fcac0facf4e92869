-- uses: ad_mart_build
SELECT country_code, state_name, geo_granularity, sum(spend)::DECIMAL(28, 2) AS total_spend,
    avg(ctr) AS avg_ctr
FROM ad_mart_build
WHERE state_name IS NOT NULL
GROUP BY ALL
