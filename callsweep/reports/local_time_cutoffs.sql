WITH cutoffs AS (
    SELECT zone_name, retention_days,
        timezone('UTC', timezone(zone_name,
            timezone(zone_name, TIMESTAMPTZ '2025-01-01 00:00:00+00') - to_days(retention_days)
        )) AS record_cutoff,
        TIMESTAMP '2025-01-01' - to_days(retention_days) AS file_cutoff
    FROM (
        SELECT zone_name, unnest([90, 180, 365]) AS retention_days
        FROM unnest(['UTC', 'America/New_York', 'Australia/Sydney']) zones(zone_name)
    )
)
SELECT *,
    (SELECT count(*) FROM records
        WHERE table_name = 'xml_cdr' AND known AND row_time <= record_cutoff) AS cdr_purged,
    (SELECT count(*) FROM records
        WHERE table_name = 'voicemail_messages' AND known AND row_time <= record_cutoff)
        AS messages_purged,
    (SELECT count(*) FROM rotated_logs WHERE mtime <= file_cutoff) AS logs_purged
FROM cutoffs
