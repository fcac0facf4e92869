-- One row per record of each file, the header being record 0.
WITH texts AS (
    SELECT file_id, feed, unnest(records) AS record,
        generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT *, list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                    '(?:"[^"]*"?|[^"\n])+\n?'),
                lambda line: regexp_replace(line, '\r?\n$', '')
            ),
            lambda line: line <> ''
        ) AS records
        FROM feed_files
    )
)
SELECT file_id, feed, record_no,
    regexp_full_match(record || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') AS well_quoted,
    list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM texts
