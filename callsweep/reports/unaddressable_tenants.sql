SELECT * FROM (
    SELECT domain_uuid, domain_name,
        CASE
            WHEN domain_name IS NULL THEN 'no_name'
            WHEN NOT regexp_full_match(domain_name, '[A-Za-z0-9.-]+') THEN 'bad_characters'
            WHEN domain_name = 'all' THEN 'keyword'
            WHEN count(*) OVER (PARTITION BY domain_name) > 1 THEN 'shared_name'
        END AS problem,
        (SELECT count(*) FROM records r WHERE r.domain_uuid = d.domain_uuid) AS records_held
    FROM domains d
)
WHERE problem IS NOT NULL
