WITH history(file_path, purged, is_fax, fax_success) AS (
    SELECT file_path, purged, true, NULL FROM records WHERE table_name = 'fax_files'
    UNION ALL
    SELECT fax_file, purged, false, fax_success
    FROM (SELECT DISTINCT * FROM fax_logs)
    JOIN (SELECT DISTINCT * FROM records WHERE table_name = 'fax_logs') ON row_uuid = fax_log_uuid
)
SELECT file_path, count(*) FILTER (is_fax AND purged) AS faxes_purged,
    count(*) FILTER (is_fax AND NOT purged) AS faxes_kept,
    count(*) FILTER (NOT is_fax AND purged) AS attempts_purged,
    count(*) FILTER (NOT is_fax AND NOT purged) AS attempts_kept,
    coalesce(bool_and(purged) FILTER (fax_success), false) AS proof_lost
FROM history
WHERE file_path <> ''
GROUP BY ALL
HAVING bool_or(is_fax) AND bool_or(purged) AND bool_or(NOT purged)
