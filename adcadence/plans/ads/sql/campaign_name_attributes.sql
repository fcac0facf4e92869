WITH names AS (
    SELECT id AS campaign_id, campaign_name, min(date) AS first_date, max(date) AS last_date,
        string_split(campaign_name[14:], '_') AS words
    FROM net2_report GROUP BY 1, 2
), judged AS (
    SELECT *, coalesce(starts_with(campaign_name, 'ad_network_2_') AND len(words) >= 3
        AND words[1] <> '' AND regexp_full_match(words[2], '[A-Z]{2}'), false) AS conforms,
        if(conforms, words, NULL) AS tokens
    FROM names
)
SELECT campaign_id, campaign_name, conforms, tokens[1] AS platform, tokens[2] AS country_code,
    nullif(tokens[3], '') AS audience, nullif(tokens[4], '') AS targeting,
    nullif(array_to_string(tokens[5:], '_'), '') AS suffix, first_date, last_date
FROM judged
