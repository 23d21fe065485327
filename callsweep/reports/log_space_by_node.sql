SELECT node_name,
    CASE
        WHEN dir_path <> '/var/log/switch' THEN 'other_directory'
        WHEN is_file IS NOT TRUE THEN 'not_a_file'
        WHEN file_name = 'switch.log' THEN 'live'
        WHEN NOT starts_with(file_name, 'switch.log.') THEN 'other_name'
        WHEN mtime <= TIMESTAMP '2024-10-03' THEN 'expired'
        ELSE 'retained'
    END AS category,
    count(*) AS entry_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    min(mtime) AS oldest_mtime
FROM (SELECT DISTINCT * FROM log_files)
GROUP BY ALL
