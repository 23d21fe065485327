SELECT DISTINCT node_name, dir_path || '/' || file_name AS file_path, size_bytes, mtime,
    (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(mtime)) // 86400000000 AS age_days
FROM rotated_logs
WHERE purged
