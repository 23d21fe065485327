SELECT table_name, greatest(days - age, 0) AS run_number, count(*) AS rows_purged,
    count(DISTINCT domain_uuid) AS tenants_hit
FROM scheduled_records
WHERE days IS NOT NULL AND row_time IS NOT NULL
GROUP BY ALL
