WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
longest AS (
    SELECT u.host, u.path, r.host || r.path AS rule, r.verdict
    FROM (SELECT DISTINCT host, path FROM urls) u
    JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY u.host, u.path ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN longest USING (host, path)
