SELECT voicemail_message_uuid, domain_uuid, created_epoch, voicemail_id IS NOT NULL AS in_manifest,
    mailbox_dir, count(file_name) AS files_matched
FROM messages m LEFT JOIN message_files USING (voicemail_message_uuid)
WHERE m.purged
GROUP BY ALL
