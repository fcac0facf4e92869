-- uses: ad_mart_reconciled
WITH places AS (
    SELECT date_trunc('month', date)::DATE AS month, country_code, state_id,
        (100 * coalesce(sum(spend), 0))::HUGEINT AS cents
    FROM ad_mart_reconciled WHERE country_code IS NOT NULL GROUP BY ALL
), markets AS (
    SELECT month, country_code, coalesce(sum(cents) FILTER (state_id IS NULL), 0) AS pool,
        sum(cents) FILTER (state_id IS NOT NULL AND cents > 0) AS weight
    FROM places GROUP BY ALL
), shares AS (
    SELECT *, abs(pool) * cents // weight AS share, abs(pool) * cents % weight AS cut_off
    FROM places JOIN markets USING (month, country_code)
    WHERE state_id IS NOT NULL AND cents > 0
), amounts AS (
    SELECT month, country_code, state_id, sign(pool) * (share + (
        row_number() OVER (market ORDER BY cut_off DESC, state_id)
            <= abs(pool) - sum(share) OVER market
    )::INTEGER) AS allocated
    FROM shares WINDOW market AS (PARTITION BY month, country_code)
), result AS (
    SELECT month, country_code, state_id, cents, coalesce(allocated, 0) AS allocated
    FROM places LEFT JOIN amounts USING (month, country_code, state_id) WHERE state_id IS NOT NULL
    UNION ALL
    SELECT month, country_code, NULL, 0, pool FROM markets WHERE weight IS NULL
)
SELECT month, country_code, state_id, (cents::BIGINT * 0.01)::DECIMAL(28, 2) AS located_spend,
    (allocated::BIGINT * 0.01)::DECIMAL(28, 2) AS allocated_spend,
    (located_spend + allocated_spend)::DECIMAL(28, 2) AS estimated_spend
FROM result
