SELECT file_path, problem, count(*) AS purged_rows
FROM records JOIN path_problems USING (file_path)
WHERE file_kind = 'media' AND purged AND problem IS NOT NULL
GROUP BY ALL
