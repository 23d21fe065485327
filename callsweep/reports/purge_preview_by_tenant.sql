SELECT domain_uuid, table_name, domain_name, days AS retention_days,
    count(*) FILTER (purged) AS rows_purged, count(*) FILTER (NOT purged) AS rows_kept,
    count(*) FILTER (purged) / count(*) AS purged_share
FROM scheduled_records
WHERE known
GROUP BY ALL
