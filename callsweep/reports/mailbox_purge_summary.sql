SELECT voicemail_uuid, v.domain_uuid, v.voicemail_id, count(*) FILTER (purged) AS messages_purged,
    count(*) FILTER (NOT purged) AS messages_kept,
    count(*) FILTER (purged AND regexp_full_match(message_status, '[sS][aA][vV][eE][dD]'))
        AS saved_purged,
    count(*) FILTER (purged AND m.domain_uuid IS DISTINCT FROM v.domain_uuid) AS foreign_purged
FROM voicemails v JOIN messages m USING (voicemail_uuid)
GROUP BY ALL
HAVING messages_purged > 0
