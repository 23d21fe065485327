SELECT DISTINCT r.file_path, if(m.file_path IS NULL, 'absent', 'removed') AS outcome,
    coalesce(size_bytes, 0) AS bytes_freed
FROM records r LEFT JOIN stored_media m ON m.file_path = r.file_path
WHERE purged AND r.file_path IS NOT NULL
