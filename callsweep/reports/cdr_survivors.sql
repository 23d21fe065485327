SELECT row_uuid AS xml_cdr_uuid, domain_uuid, row_time AS start_stamp,
    CASE WHEN domain_uuid IS NULL THEN 'no_tenant' WHEN NOT known THEN 'unknown_tenant'
        WHEN days IS NULL THEN 'not_covered' WHEN row_time IS NULL THEN 'no_time'
        ELSE 'too_young' END AS kept_because
FROM scheduled_records
WHERE table_name = 'xml_cdr' AND NOT purged
