SELECT *, 4 AS exit_status
FROM (VALUES
    ('recordings_and_cdr', 'ok', (
        SELECT count(*) FROM records
        WHERE purged AND table_name IN ('call_recordings', 'xml_cdr'))),
    ('fax', 'failed', 0),
    ('voicemail', 'ok', (SELECT count(*) FROM messages WHERE purged)),
    ('logs', 'ok', (SELECT count(*) FROM rotated_logs WHERE purged))
) jobs(job_name, status, rows_purged)
