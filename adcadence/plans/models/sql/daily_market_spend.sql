-- uses: ad_mart_reconciled
-- The series that the spend forecast continues.
SELECT ad_network, country_code, date, coalesce(sum(spend), 0) AS spend
FROM ad_mart_reconciled
WHERE country_code IS NOT NULL
GROUP BY ALL
