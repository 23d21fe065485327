-- Definitions that the jobs' plain SQL shares (DuckDB). "Now" is 2025-01-01 00:00 UTC.
WITH
record_table_names AS (
    SELECT unnest(['call_recordings', 'xml_cdr', 'fax_files', 'fax_logs', 'voicemail_messages'])
        AS table_name
),
stored_records(table_name, row_uuid, domain_uuid, row_time, file_path, caller_number) AS (
    SELECT 'call_recordings', call_recording_uuid, domain_uuid, call_recording_date,
        call_recording_path || '/' || call_recording_name, NULL
    FROM call_recordings
    UNION ALL
    SELECT 'xml_cdr', xml_cdr_uuid, domain_uuid, start_stamp, record_path || '/' || record_name,
        caller_id_number
    FROM xml_cdr
    UNION ALL
    SELECT 'fax_files', fax_file_uuid, domain_uuid, fax_date, fax_file_path, fax_caller_id_number
    FROM fax_files
    UNION ALL
    SELECT 'fax_logs', fax_log_uuid, domain_uuid, fax_date, NULL, NULL FROM fax_logs
    UNION ALL
    SELECT 'voicemail_messages', voicemail_message_uuid, domain_uuid,
        make_timestamp(created_epoch * 1000000), NULL, caller_id_number
    FROM voicemail_messages
),
-- age is in whole days. purged is for 90 days and all tenants; listed is whether the
-- tenant is one of the four that the standard policy spares.
records AS (
    SELECT r.*, d.domain_name, d.domain_uuid IS NOT NULL AS known,
        epoch_us(TIMESTAMP '2025-01-01') - epoch_us(row_time) AS age_us,
        (age_us // 86400000000 - (age_us % 86400000000 < 0)::INT)::BIGINT AS age,
        coalesce(known AND row_time <= TIMESTAMP '2024-10-03', false) AS purged,
        d.domain_name IN ('alder.example', 'birch.example', 'cedar.example', 'dune.example')
            AS listed
    FROM stored_records r LEFT JOIN domains d ON r.domain_uuid = d.domain_uuid
),
legs AS (
    SELECT DISTINCT c.*, d.domain_uuid IS NOT NULL AS known,
        coalesce(known AND start_stamp <= TIMESTAMP '2024-10-03', false) AS purged
    FROM xml_cdr c LEFT JOIN domains d ON c.domain_uuid = d.domain_uuid
),
stored_media AS (SELECT DISTINCT * FROM media_files),
rotated_logs AS (
    SELECT *, coalesce(mtime <= TIMESTAMP '2024-10-03', false) AS purged
    FROM log_files
    WHERE is_file AND dir_path = '/var/log/switch' AND starts_with(file_name, 'switch.log.')
),
messages AS (
    SELECT m.*, r.purged, r.listed, v.voicemail_id,
        '/var/lib/switch/storage/voicemail/default/' || r.domain_name || '/' || v.voicemail_id
            AS mailbox_dir
    FROM voicemail_messages m
    JOIN records r ON r.table_name = 'voicemail_messages' AND r.row_uuid = m.voicemail_message_uuid
    LEFT JOIN voicemails v ON v.voicemail_uuid = m.voicemail_uuid
),
message_files AS (
    SELECT m.voicemail_message_uuid, m.purged, m.listed, f.*
    FROM messages m JOIN (SELECT DISTINCT * FROM voicemail_files) f
        ON f.dir_path = m.mailbox_dir AND contains(f.file_name, m.voicemail_message_uuid)
    WHERE NOT starts_with(f.file_name, '.')
),
path_problems AS (
    SELECT file_kind, file_path,
        CASE
            WHEN NOT starts_with(file_path, '/') THEN 'relative'
            WHEN list_contains(string_split(file_path, '/'), '..') THEN 'parent_step'
            WHEN file_kind = 'media' AND NOT starts_with(file_path, '/var/lib/switch/')
                THEN 'outside_root'
            WHEN list_has_any(string_split(file_path, '/')[2:], ['', '.']) THEN 'not_normal'
            WHEN regexp_matches(file_path, '[\x00-\x1f]| $') THEN 'odd_text'
        END AS problem
    FROM (
        SELECT 'media' AS file_kind, file_path FROM records
        UNION SELECT 'voicemail', dir_path || '/' || file_name FROM voicemail_files
        UNION SELECT 'log', dir_path || '/' || file_name FROM log_files
    )
),
-- Under the standard policy: every owner of every file, and what is to be done with those due.
file_owners(file_kind, node_name, file_path, gone) AS (
    SELECT 'media', NULL, file_path, coalesce(purged AND NOT listed, false) FROM records
    UNION ALL
    SELECT 'voicemail', NULL, dir_path || '/' || file_name, coalesce(purged AND NOT listed, false)
    FROM message_files
    UNION ALL
    SELECT 'log', node_name, dir_path || '/' || file_name, true FROM rotated_logs WHERE purged
),
needed_paths AS (
    SELECT list_reduce(string_split(file_path, '/'), lambda so_far, step: CASE
        WHEN step IN ('', '.') THEN so_far
        WHEN step = '..' THEN regexp_replace(so_far, '/[^/]*$', '')
        ELSE so_far || '/' || step END) AS file_path
    FROM file_owners WHERE NOT gone AND starts_with(file_path, '/')
),
file_decisions AS (
    SELECT DISTINCT file_kind, node_name, file_path,
        CASE
            WHEN NOT regexp_full_match(node_name, '\w[\w.-]*') THEN 'odd_node_name'
            WHEN problem IS NOT NULL THEN problem
            WHEN file_kind = 'media'
                AND starts_with(file_path, '/var/lib/switch/storage/voicemail/default/')
                THEN 'voicemail_area'
            WHEN file_path IN (FROM needed_paths) THEN 'still_needed'
            ELSE 'remove'
        END AS decision
    FROM file_owners JOIN path_problems USING (file_kind, file_path)
    WHERE gone
),
policy_items AS (
    SELECT policy_id, trim(item, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS item
    FROM (SELECT policy_id, unnest(string_split(domain_list, ',')) AS item FROM retention_policies)
),
valid_policies AS (
    SELECT * FROM retention_policies p
    WHERE retention_days >= 0 AND (scope_mode = 'all' OR (
        scope_mode IN ('include', 'exclude') AND domain_list IS NOT NULL AND NOT EXISTS (
            FROM policy_items i
            WHERE i.policy_id = p.policy_id AND NOT (
                regexp_full_match(item, '[A-Za-z0-9.-]+')
                AND EXISTS (FROM domains WHERE domain_name = item)))))
),
policy_scope AS (
    SELECT p.*, d.domain_uuid, d.domain_name
    FROM valid_policies p JOIN domains d ON scope_mode = 'all' OR domain_name IS NOT NULL
    WHERE scope_mode = 'all' OR (scope_mode = 'include') = EXISTS (
        FROM policy_items i WHERE i.policy_id = p.policy_id AND item = domain_name)
),
scheduled_records AS (
    SELECT r.* EXCLUDE (purged), days, coalesce(age >= days, false) AS purged
    FROM records r LEFT JOIN (
        SELECT domain_uuid, min(retention_days) AS days
        FROM policy_scope WHERE schedule_name = 'daily' GROUP BY ALL
    ) USING (domain_uuid)
),
request_arguments AS (
    SELECT *,
        coalesce(regexp_full_match(days_arg, '[ \t\v\f\r]*[0-9]+[ \t\v\f\r]*'), false) AS days_ok,
        coalesce(regexp_full_match(domains_arg, '[ \t\v\f\r]*all[ \t\v\f\r]*'), false) AS for_all
    FROM purge_requests
),
-- The items of the well-formed lists.
request_items AS (
    SELECT *, EXISTS (FROM domains WHERE domain_name = item) AS known
    FROM (
        SELECT request_id, argument_name, generate_subscripts(items, 1) AS item_position,
            unnest(items) AS item
        FROM (
            SELECT *, regexp_extract_all(list, '[A-Za-z0-9.-]+') AS items
            FROM (
                SELECT request_id, 'domains' AS argument_name, domains_arg AS list
                FROM request_arguments WHERE NOT for_all
                UNION ALL
                SELECT request_id, 'exclude', exclude_arg FROM request_arguments
            )
            WHERE regexp_full_match(list || ',', '([ \t\v\f\r]*[A-Za-z0-9.-]+[ \t\v\f\r]*,)+')
        )
    )
),
request_lists AS (
    SELECT request_id, argument_name, list(item ORDER BY item_position) AS names,
        arg_min(item, item_position) FILTER (NOT known) AS first_unknown
    FROM request_items GROUP BY ALL
),
valid_requests AS (
    SELECT r.request_id, requested_at, coalesce(d.names, e.names, []) AS names,
        try_cast(regexp_extract(days_arg, '[0-9]+') AS INT) AS days,
        epoch_us(requested_at) - days::HUGEINT * 86400000000 AS cutoff_us,
        CASE WHEN exclude_arg IS NOT NULL THEN 'exclude' WHEN for_all THEN 'all' ELSE 'include' END
            AS scope_mode
    FROM request_arguments r
    LEFT JOIN request_lists d ON d.request_id = r.request_id AND d.argument_name = 'domains'
    LEFT JOIN request_lists e ON e.request_id = r.request_id AND e.argument_name = 'exclude'
    WHERE days_ok AND d.first_unknown IS NULL AND e.first_unknown IS NULL AND (
        (for_all AND (exclude_arg IS NULL OR e.names IS NOT NULL))
        OR (d.names IS NOT NULL AND exclude_arg IS NULL))
),
request_scope AS (
    SELECT request_id, requested_at, cutoff_us, domain_uuid
    FROM valid_requests JOIN domains ON CASE scope_mode
        WHEN 'all' THEN true
        WHEN 'include' THEN list_contains(names, domain_name)
        ELSE domain_name IS NOT NULL AND NOT list_contains(names, domain_name) END
)
