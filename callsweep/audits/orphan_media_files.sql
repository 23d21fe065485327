SELECT *, coalesce(mtime <= TIMESTAMP '2024-10-03', false) AS is_old
FROM stored_media ANTI JOIN records USING (file_path)
