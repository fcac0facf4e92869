-- uses: ad_mart_reconciled
SELECT ad_network, country_code, count(*) AS row_count, list(cpc ORDER BY cpc) AS cpc_values
FROM ad_mart_reconciled
WHERE clicks > 0 AND spend >= 0
GROUP BY 1, 2
ORDER BY 1, 2
