SELECT *,
    CASE
        WHEN found_uuid NOT IN (SELECT voicemail_message_uuid FROM voicemail_messages)
            THEN 'no_message'
        WHEN starts_with(file_name, '.') THEN 'hidden'
        ELSE 'unreachable'
    END AS cause
FROM (
    SELECT DISTINCT dir_path, file_name, size_bytes,
        lower(regexp_extract(file_name, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'))
            AS found_uuid
    FROM voicemail_files ANTI JOIN message_files USING (dir_path, file_name)
)
WHERE found_uuid <> ''
