-- uses: ad_mart_reconciled
WITH daily AS (
    SELECT date, ad_network, country_code, sum(spend)::DECIMAL(28, 2) AS usd_spend
    FROM ad_mart_reconciled GROUP BY ALL
)
SELECT daily.*, rate_date, currency, per_usd,
    round(usd_spend * per_usd, 2)::DECIMAL(38, 2) AS local_spend
FROM daily
LEFT JOIN (FROM fx_rates WHERE currency IS NOT NULL AND per_usd > 0) rates
    ON rates.country_code = daily.country_code AND rate_date <= date
QUALIFY row_number() OVER (
    PARTITION BY date, ad_network, daily.country_code
    ORDER BY rate_date DESC, per_usd DESC, currency DESC
) = 1
