SELECT left(file_path, place - 1) AS dir_path, count(*) AS files_before,
    coalesce(sum(size_bytes), 0)::BIGINT AS bytes_before, count(*) FILTER (stays) AS files_after,
    coalesce(sum(size_bytes) FILTER (stays), 0)::BIGINT AS bytes_after,
    NOT bool_or(stays) AS emptied
FROM (
    SELECT *, unnest(range(2, length(file_path) + 1)) AS place,
        NOT EXISTS (FROM records r WHERE purged AND r.file_path = m.file_path) AS stays
    FROM stored_media m
)
WHERE file_path[place] = '/'
GROUP BY ALL
