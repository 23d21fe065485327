SELECT coalesce(r.row_uuid, c.row_uuid) AS call_uuid,
    CASE
        WHEN c.row_uuid IS NULL THEN 'no_call'
        WHEN r.row_uuid IS NULL THEN if(c.file_path IS NULL, NULL, 'no_recording')
        WHEN r.purged <> c.purged THEN 'split_by_purge'
        WHEN r.domain_uuid IS DISTINCT FROM c.domain_uuid THEN 'tenant_differs'
        WHEN r.file_path IS DISTINCT FROM c.file_path THEN 'file_differs'
    END AS finding,
    r.purged AS recording_purged, c.purged AS call_purged
FROM (FROM records WHERE table_name = 'call_recordings') r
FULL JOIN (SELECT DISTINCT * FROM records WHERE table_name = 'xml_cdr') c
    ON r.row_uuid = c.row_uuid
WHERE finding IS NOT NULL
