SELECT xml_cdr_uuid, earliest.request_id, earliest.requested_at AS purged_at
FROM (
    SELECT xml_cdr_uuid, min(struct_pack(requested_at, request_id)) AS earliest
    FROM xml_cdr JOIN request_scope USING (domain_uuid)
    WHERE epoch_us(start_stamp) <= cutoff_us
        AND (insert_date IS NULL OR insert_date <= requested_at)
    GROUP BY ALL
)
