SELECT request_id, days AS retention_days, scope_mode,
    CASE WHEN scope_mode <> 'all' THEN array_to_string(names, ', ') END AS domain_list,
    len(list_distinct(names))::INT AS distinct_names
FROM valid_requests
