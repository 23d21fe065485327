WITH files AS (
    SELECT domain_uuid, file_path, size_bytes, max(age) AS age
    FROM records JOIN stored_media USING (file_path)
    WHERE table_name = 'call_recordings' AND known AND size_bytes > 0
    GROUP BY ALL
), tries AS (
    SELECT domain_uuid, days, sum(size_bytes)::BIGINT AS bytes_held,
        sum(if(age >= days, 0, size_bytes))::BIGINT AS kept
    FROM (SELECT *, unnest(range(3651))::INT AS days FROM files)
    GROUP BY ALL
)
SELECT domain_uuid, bytes_held, max(days) FILTER (2 * kept <= bytes_held) AS retention_days,
    arg_max(kept, days) FILTER (2 * kept <= bytes_held) AS bytes_kept
FROM tries
GROUP BY ALL
