SELECT domain_uuid, domain_name, count(*) AS files_held,
    coalesce(sum(size_bytes), 0)::BIGINT AS bytes_held, count(*) FILTER (freed) AS files_freed,
    coalesce(sum(size_bytes) FILTER (freed), 0)::BIGINT AS bytes_freed
FROM (
    SELECT domain_uuid, domain_name, file_path, bool_or(purged) AS freed
    FROM records WHERE known GROUP BY ALL
) JOIN stored_media USING (file_path)
GROUP BY ALL
