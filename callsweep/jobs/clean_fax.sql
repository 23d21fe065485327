SELECT table_name, row_uuid, domain_name, row_time AS fax_date, file_path
FROM records
WHERE table_name IN ('fax_files', 'fax_logs') AND row_time <= TIMESTAMP '2024-01-02'
    AND domain_name IN ('birch.example', 'cedar.example', 'dune.example')
