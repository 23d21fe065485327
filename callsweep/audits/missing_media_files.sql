SELECT DISTINCT table_name, row_uuid, domain_uuid, r.file_path,
    if(m.file_path IS NULL, 'absent', 'empty') AS problem
FROM records r LEFT JOIN stored_media m ON m.file_path = r.file_path
WHERE NOT purged AND r.file_path IS NOT NULL AND (m.file_path IS NULL OR size_bytes = 0)
