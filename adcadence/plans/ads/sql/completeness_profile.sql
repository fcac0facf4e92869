-- uses: ad_mart_build
UNPIVOT (
    SELECT count(*) AS "Total Records",
        count(state_name) AS "Records with State Detail",
        count(*) - count(country_name) AS "Records with Missing Country Name",
        count(*) FILTER (spend = 0) AS "Records with Zero Spend",
        count(*) FILTER (impressions = 0) AS "Records with Zero Impressions"
    FROM ad_mart_build
) ON COLUMNS(*) INTO NAME metric VALUE value
