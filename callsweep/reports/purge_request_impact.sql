SELECT request_id, count(DISTINCT s.domain_uuid) AS tenants_covered,
    count(xml_cdr_uuid) AS cdr_rows
FROM valid_requests
LEFT JOIN request_scope s USING (request_id)
LEFT JOIN xml_cdr c ON c.domain_uuid = s.domain_uuid AND epoch_us(start_stamp) <= s.cutoff_us
GROUP BY ALL
