-- uses: csv_records, csv_headers, csv_fields
WITH unreadable AS (
    SELECT file_id, 'bad_header' AS reason FROM feed_files ANTI JOIN csv_headers USING (file_id)
    UNION
    SELECT file_id, 'bad_quoting' FROM csv_records SEMI JOIN csv_headers USING (file_id)
    WHERE NOT well_quoted
), in_records AS (
    SELECT file_id, record_no, 'bad_field_count' AS reason
    FROM csv_records JOIN csv_headers USING (file_id) WHERE len(fields) <> len(header)
    UNION ALL BY NAME
    SELECT file_id, record_no, 'bad_value' AS reason, name AS column_name, text AS raw_value
    FROM csv_fields WHERE NOT valid
)
SELECT file_id, coalesce(record_no, 0) AS record_no, column_name, feed, file_name, reason, raw_value
FROM (FROM unreadable UNION ALL BY NAME FROM in_records ANTI JOIN unreadable USING (file_id))
JOIN feed_files USING (file_id)
