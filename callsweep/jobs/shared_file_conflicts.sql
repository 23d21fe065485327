SELECT file_path, count(*) FILTER (purged) AS purged_rows,
    count(*) FILTER (NOT purged) AS kept_rows, max(row_time) FILTER (NOT purged) AS newest_kept
FROM records
WHERE file_path IS NOT NULL
GROUP BY ALL
HAVING purged_rows > 0 AND kept_rows > 0
