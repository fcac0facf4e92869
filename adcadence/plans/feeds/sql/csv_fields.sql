-- uses: csv_records, csv_headers
-- One row per field of each data record that has the header's length.
SELECT *, CASE
    WHEN text IS NULL OR name IN ('name', 'campaign_name', 'country_code', 'location_type')
        THEN true
    WHEN name IN ('date', 'update_date') THEN
        regexp_full_match(text, ' *\d{4}-\d\d-\d\d *')
        AND coalesce(try_cast(text AS DATE) >= DATE '0001-01-01', false)
    WHEN NOT regexp_full_match(text, ' *-?\d+(\.\d+)? *') THEN false
    WHEN name = 'spend'
        THEN coalesce(abs(try_cast(text AS DECIMAL(38, 2))) < 10000000000000000, false)
    ELSE try_cast(try_cast(text AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL
END AS valid
FROM (
    SELECT file_id, feed, record_no, unnest(header) AS name, nullif(unnest(fields), '') AS text
    FROM csv_records JOIN csv_headers USING (file_id)
    WHERE record_no > 0 AND len(fields) = len(header)
)
