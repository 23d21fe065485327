SELECT r.request_id,
    CASE
        WHEN days_arg IS NOT NULL AND NOT days_ok THEN 'bad_days'
        WHEN domains_arg IS NOT NULL AND NOT for_all AND d.names IS NULL THEN 'bad_domains'
        WHEN d.first_unknown IS NOT NULL THEN 'unknown_domain'
        WHEN exclude_arg IS NOT NULL AND e.names IS NULL THEN 'bad_exclude'
        WHEN e.first_unknown IS NOT NULL THEN 'unknown_exclude'
        WHEN days_arg IS NULL THEN 'missing_days'
        WHEN domains_arg IS NULL THEN 'missing_domains'
        WHEN exclude_arg IS NOT NULL AND NOT for_all THEN 'exclude_without_all'
        ELSE 'ok'
    END AS status,
    CASE status WHEN 'unknown_domain' THEN d.first_unknown
        WHEN 'unknown_exclude' THEN e.first_unknown END AS first_unknown
FROM request_arguments r
LEFT JOIN request_lists d ON d.request_id = r.request_id AND d.argument_name = 'domains'
LEFT JOIN request_lists e ON e.request_id = r.request_id AND e.argument_name = 'exclude'
