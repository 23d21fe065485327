SELECT file_path, count(*) FILTER (table_name = 'call_recordings') AS recording_rows,
    count(*) FILTER (table_name = 'xml_cdr') AS cdr_rows,
    count(*) FILTER (table_name = 'fax_files') AS fax_rows
FROM scheduled_records
WHERE purged AND file_path IS NOT NULL
GROUP BY ALL
