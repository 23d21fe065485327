WITH candidates AS (
    SELECT table_name, purged AND NOT listed AS due,
        file_path IS NOT NULL OR (table_name = 'voicemail_messages' AND row_uuid IN (
            SELECT voicemail_message_uuid FROM messages WHERE voicemail_id IS NOT NULL)) AS has_file
    FROM records
    UNION ALL
    SELECT 'log_files', is_file AND dir_path = '/var/log/switch'
        AND starts_with(file_name, 'switch.log.') AND mtime <= TIMESTAMP '2024-10-03', true
    FROM log_files
), judged AS (
    SELECT *, coalesce(due, false) AND 4 = (
        SELECT count(DISTINCT domain_name) FROM domains
        WHERE domain_name IN ('alder.example', 'birch.example', 'cedar.example', 'dune.example')
    ) AS gone
    FROM candidates
)
SELECT table_name, count(gone) AS rows_before, count(*) FILTER (gone) AS rows_purged,
    count(*) FILTER (NOT gone) AS rows_kept, count(*) FILTER (gone AND has_file) AS manifest_rows
FROM (FROM record_table_names UNION ALL SELECT 'log_files') LEFT JOIN judged USING (table_name)
GROUP BY ALL
