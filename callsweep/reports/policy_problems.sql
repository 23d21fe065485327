WITH skipped AS (
    SELECT policy_id, schedule_name, greatest(retention_days, 0) AS days,
        CASE
            WHEN retention_days IS NULL OR retention_days < 0 THEN 'bad_days'
            WHEN scope_mode IS NULL OR scope_mode NOT IN ('include', 'exclude') THEN 'bad_mode'
            WHEN domain_list IS NULL OR policy_id IN (
                SELECT policy_id FROM policy_items
                WHERE NOT regexp_full_match(item, '[A-Za-z0-9.-]+')
            ) THEN 'bad_list'
            ELSE 'unknown_domain'
        END AS problem,
        coalesce(
            nullif(regexp_extract(lower(scope_mode), '^\s*(all|include|exclude)\s*$', 1), ''),
            if(domain_list IS NULL, 'all', 'include')
        ) AS meant
    FROM retention_policies ANTI JOIN valid_policies USING (policy_id)
), tenants AS (
    SELECT policy_id, domain_uuid, (
        SELECT min(retention_days) FROM policy_scope v
        WHERE v.schedule_name = p.schedule_name AND v.domain_uuid = d.domain_uuid
    ) AS days_in_force
    FROM skipped p JOIN domains d ON meant = 'all' OR domain_name IS NOT NULL
    WHERE meant = 'all' OR (meant = 'include') = EXISTS (
        FROM policy_items i WHERE i.policy_id = p.policy_id AND item = domain_name)
), effects AS (
    SELECT policy_id, schedule_name, problem, count(DISTINCT tenants.domain_uuid) AS tenants_meant,
        count(*) FILTER (age >= days AND (age >= days_in_force) IS NOT TRUE) AS records_staying
    FROM skipped LEFT JOIN tenants USING (policy_id) LEFT JOIN records USING (domain_uuid)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY schedule_name ORDER BY records_staying DESC, tenants_meant DESC, policy_id
)::INT AS priority
FROM effects
