-- uses: ad_mart_build
FROM ad_mart_build
