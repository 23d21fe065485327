SELECT table_name, count(*) FILTER (purged) AS rows_purged,
    count(*) FILTER (NOT purged) AS rows_kept,
    count(DISTINCT file_path) FILTER (purged) AS files_listed
FROM record_table_names LEFT JOIN records USING (table_name)
WHERE table_name IN ('call_recordings', 'xml_cdr', 'fax_files')
GROUP BY ALL
