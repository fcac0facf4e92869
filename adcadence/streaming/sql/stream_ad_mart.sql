-- uses: ad_mart_reconciled
FROM ad_mart_reconciled
