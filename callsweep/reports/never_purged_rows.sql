SELECT table_name, domain_uuid,
    CASE WHEN domain_uuid IS NULL THEN 'no_tenant' WHEN NOT known THEN 'unknown_tenant'
        WHEN days IS NULL THEN 'not_covered' WHEN row_time IS NULL THEN 'no_time'
        WHEN row_time > TIMESTAMP '2025-01-01' THEN 'future_time' END AS cause,
    count(*) AS row_count
FROM scheduled_records
WHERE cause IS NOT NULL
GROUP BY ALL
